"""Keep one row per key with an explicit, total winner order.

Both helpers are aggregations, not windows: Spark combines map-side before
the shuffle, so a key that holds a third of all rows collapses to one row
per task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], use_max: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[r.alias(f"_r{i}") for i, r in enumerate(rank)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    pick = F.max(ranked) if use_max else F.min(ranked)
    return df.groupBy(*keys).agg(pick.alias("_win")).select(
        *keys, *[F.col(f"_win._row.{c}").alias(c) for c in payload]
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "src_line") -> DataFrame:
    """Keep the row with the smallest ``order`` value per key (file order)."""
    return _pick(df, keys, [F.col(order)], use_max=False)


def best_per_key(df: DataFrame, keys: Sequence[str], by: str, order: str = "src_line") -> DataFrame:
    """Keep the row with the greatest ``by`` per key; null loses to any value
    and remaining ties go to the smallest ``order``."""
    rank = [F.col(by).isNotNull(), F.coalesce(F.col(by), F.lit(0)), -F.col(order)]
    return _pick(df, keys, rank, use_max=True)
