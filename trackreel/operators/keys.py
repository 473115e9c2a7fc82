"""Dense surrogate keys 1..n and running totals in a given total order.

A global range-partitioned sort numbers the rows within each partition
(``monotonically_increasing_id`` keeps the partition index in its upper
bits); a table of per-partition counts, whose size is bounded by the number
of partitions and not by the data, gives each partition its offset.  The
sorted rows are checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def dense_key(df: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Add ``key`` numbering the rows 1..n by ``order``, which must be total."""
    ordered = (
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(key, F.col("_base") + in_part + 1)
        .drop("_part", "_base", "_mid")
    )


def running_total_before(df: DataFrame, order: Sequence[Column], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before each row in the
    total ``order`` (0 for the first row).

    Same scheme as :func:`dense_key`: each range partition sums its own rows
    with a window keyed by the partition, and the table of per-partition
    sums, bounded by the number of partitions, gives each partition its base.
    """
    ordered = (
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    with_part = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    in_part = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = with_part.withColumn("_local", F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
    sums = with_part.groupBy("_part").agg(F.sum(weight).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_base") + F.col("_local"))
        .drop("_part", "_base", "_mid", "_local")
    )
