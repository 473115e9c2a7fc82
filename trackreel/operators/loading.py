"""Sorts the rows of the warehouse tables into those that can be loaded and those that can't.

Tables are taken parents first. A row that is set aside takes the rows that refer to it along,
so what remains breaks no constraint, and flawed source rows don't block the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackreel.operators.quality import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, row_key

#: Tables that can be judged at the same time; each refers only to tables of earlier groups.
LOAD_ORDER = [
    ["dim_artist", "dim_genre", "dim_profession"],
    ["dim_track", "dim_title"],
    ["bridge_genre", "bridge_profession", "fact_track_title"],
]

#: Column that names the constraint a row breaks; null in rows that can be loaded.
BROKEN = "broken_constraint"


def _preference(name: str) -> list[Column]:
    """Which of several rows with one primary key is loaded: the first in this order."""
    if name != "fact_track_title":
        return []
    return [F.col("popularity").desc(), F.col("fuzzy_match").isNotNull().asc(), F.col("fuzzy_match").desc()]


def judge_rows(name: str, table: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """``table`` with the first constraint that each row breaks.

    Rows are set aside in this order: for a null in a required column, for a foreign key without
    a loaded row of the parent (``loaded`` holds the parents' loaded rows), and where rows share
    a primary key, all but the preferred one. Of rows that are equal in all that the preference
    looks at, the one with the smallest remaining values stays.
    """
    nulls = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[name]]
    judged, orphans = table, []
    for child, column, parent, key in FOREIGN_KEYS:
        if child == name:
            there = f"_parent_of_{column}"
            parents = loaded[parent].select(F.col(key).alias(there))
            judged = judged.join(parents, F.col(column) == F.col(there), "left")
            orphans.append(F.when(F.col(there).isNull(), F.lit(f"foreign_key:{column}")))
    judged = judged.select(*table.columns, F.coalesce(*nulls, *orphans).alias(BROKEN))
    keys = PRIMARY_KEYS[name]
    rest = [F.col(c).asc_nulls_first() for c in table.columns if c not in keys]
    same_key = Window.partitionBy(*keys).orderBy(F.col(BROKEN).isNotNull().asc(), *_preference(name), *rest)
    repeated = F.when(F.row_number().over(same_key) > 1, F.lit("primary_key"))
    return judged.withColumn(BROKEN, F.coalesce(BROKEN, repeated))


def loadable(judged: DataFrame) -> DataFrame:
    return judged.where(F.col(BROKEN).isNull()).drop(BROKEN)


def set_aside(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Table, primary key and broken constraint of every row that isn't loaded."""
    out = None
    for name, rows in judged.items():
        part = rows.where(F.col(BROKEN).isNotNull()).select(
            F.lit(name).alias("table_name"), row_key(PRIMARY_KEYS[name]).alias("row_key"), BROKEN
        )
        out = part if out is None else out.unionByName(part)
    return out
