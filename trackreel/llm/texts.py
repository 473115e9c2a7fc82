"""Applies Python text functions to whole texts inside Spark tasks, in bounded slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Bytes handed to a text function at once; a longer text makes a slice of its own.
SLICE_CHARS = 1_000_000

TextFunction = Callable[[list[str]], Sequence]


def slices(lengths: Sequence[int], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges whose lengths sum to at most ``limit``, or hold one item."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def with_text_results(
    docs: DataFrame, results: StructType | str, start: Callable[[], TextFunction], text: str = "text"
) -> DataFrame:
    """``docs`` with the columns of ``results``, which a Python function makes from ``text``.

    ``start`` runs once in each task and returns the function: from a list of whole texts
    (null counts as empty) to one sequence for each result column. Input columns that have
    the name of a result are replaced by it. Rows, their order and their number stay.
    """
    if isinstance(results, str):
        results = StructType.fromDDL(results)
    kept = [f for f in docs.schema.fields if f.name not in results.names]
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            texts = batch.column(width)
            for a, b in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                made = function([x or "" for x in texts[a:b].to_pylist()])
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:width], *made], [f.name for f in schema]
                )

    schema = StructType([*kept, *results.fields])
    types = [to_arrow_type(f.dataType) for f in results.fields]
    return docs.select(*[docs[f.name] for f in kept], docs[text].alias("__text")).mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, twice as many at most, chosen by the hash of ``key`` and spread over all rows."""
    share = size / max(size, rows.count())
    chosen = F.xxhash64(key) % 1_000_000 < int(2_000_000 * share - 1_000_000)
    return rows.where(chosen).limit(2 * size)


def fold(key: str, parts: int) -> Column:
    """The part, from 0, that a row's key falls in: crc32 of its text modulo ``parts``. Null falls in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors, but wide or
    repetitive rows take a fraction of the room. A session without that folder checkpoints.
    """
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        return rows.checkpoint()
    path = f"{shared.rstrip('/')}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
