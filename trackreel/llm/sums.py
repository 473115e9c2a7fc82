"""Sums arrays of a fixed shape over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers in one row of a partition's array; the rows of one place are added in one task.
PIECE = 4096


def summed(
    rows: DataFrame, fold: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...], kind: type = float
) -> np.ndarray:
    """The sum of the arrays that ``fold`` makes of the batches of each partition.

    All arrays have ``shape`` and hold numbers of ``kind``, float or int (64 bits). An empty
    partition counts too, so ``fold`` has to take no batches. What is gathered has the size of
    one array, however many rows there are.
    """
    sql, dtype = ("bigint", np.int64) if kind is int else ("double", np.float64)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.asarray(fold(batches), dtype).ravel()
        for at in range(0, len(numbers), PIECE):
            made = pa.ListArray.from_arrays([0, len(numbers[at : at + PIECE])], numbers[at : at + PIECE])
            yield pa.RecordBatch.from_arrays([pa.array([at]), made], ["at", "numbers"])

    def add(same_place: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": same_place["at"][:1], "numbers": [np.sum(np.vstack(same_place["numbers"]), axis=0)]})

    schema = f"at bigint, numbers array<{sql}>"
    total = np.zeros(int(np.prod(shape)), dtype)
    for row in rows.mapInArrow(part, schema).groupBy("at").applyInPandas(add, schema).collect():
        total[row.at : row.at + len(row.numbers)] = row.numbers
    return total.reshape(shape)
