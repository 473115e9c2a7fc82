"""Frequent items in one pass with small memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that the summary tracks. It miscounts an item by 3.5 rows in so many at most.
TRACKED = 32768


def heavy_hitters(values: DataFrame, column: str, support: float) -> DataFrame:
    """Values that hold at least ``support`` of the non-null rows, with their approximate number.

    Every such value is returned. ``approx_rows`` is off by about one row in 10,000 of all rows
    at most, so a value just below ``support`` may appear too. Each task keeps a summary of fixed
    size, and the summaries are merged.
    """
    most = int(1 / support) + 1  # no more values can reach the support
    margin = 3.5 / TRACKED
    top = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {most}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    found = top.select("total", F.inline("top")).withColumn("share", F.col("count") / F.col("total"))
    return found.where(F.col("share") >= support - margin).select(
        F.col("item").alias(column), F.col("count").alias("approx_rows"), "share"
    )
