"""Constraint checks of the eight warehouse tables, run as Spark jobs.

Parquet tables enforce no keys, so not-null, primary-key and foreign-key
constraints are checked as aggregations and anti-joins before any write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAREHOUSE_TABLES = [
    "dim_artist", "dim_track", "dim_title", "dim_genre", "dim_profession",
    "bridge_genre", "bridge_profession", "fact_track_title",
]

NOT_NULL: dict[str, list[str]] = {
    "dim_artist": ["key_artist", "artist_name"],
    "dim_track": [
        "key_track", "track_name", "duration_minutes", "spotify_url", "album",
        "release_date", "key_artist",
    ],
    "dim_title": ["key_title", "title", "original_title", "is_adult", "type", "start_year", "key_artist"],
    "dim_genre": ["key_genre", "genre"],
    "dim_profession": ["key_profession", "profession"],
    "bridge_genre": ["key_title", "key_genre"],
    "bridge_profession": ["key_artist", "key_profession"],
    "fact_track_title": ["key_track", "key_title", "key_artist", "popularity", "average_voting"],
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "dim_artist": ["key_artist"],
    "dim_track": ["key_track"],
    "dim_title": ["key_title"],
    "dim_genre": ["key_genre"],
    "dim_profession": ["key_profession"],
    "bridge_genre": ["key_title", "key_genre"],
    "bridge_profession": ["key_artist", "key_profession"],
    "fact_track_title": ["key_track", "key_title", "key_artist"],
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_track", "key_artist", "dim_artist", "key_artist"),
    ("dim_title", "key_artist", "dim_artist", "key_artist"),
    ("bridge_genre", "key_title", "dim_title", "key_title"),
    ("bridge_genre", "key_genre", "dim_genre", "key_genre"),
    ("bridge_profession", "key_artist", "dim_artist", "key_artist"),
    ("bridge_profession", "key_profession", "dim_profession", "key_profession"),
    ("fact_track_title", "key_track", "dim_track", "key_track"),
    ("fact_track_title", "key_title", "dim_title", "key_title"),
    ("fact_track_title", "key_artist", "dim_artist", "key_artist"),
]

REPORT_COLUMNS = ["table_name", "check", "columns", "violations"]


def row_key(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, primary-key text, column) holding a forbidden null."""
    frames = []
    for name, cols in NOT_NULL.items():
        df = tables[name]
        flagged = df.select(
            row_key(PRIMARY_KEYS[name]).alias("row_key"),
            F.explode(
                F.filter(
                    F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull(),
                )
            ).alias("column_name"),
        )
        frames.append(flagged.select(F.lit(name).alias("table_name"), "row_key", "column_name"))
    return _union(frames).distinct()


def _key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).withColumn("has_null", has_null)


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values with a null part or held by two or more rows."""
    frames = []
    for name, keys in PRIMARY_KEYS.items():
        bad = _key_groups(tables[name], keys).where((F.col("occurrences") > 1) | F.col("has_null"))
        frames.append(
            bad.select(
                F.lit(name).alias("table_name"), row_key(keys).alias("row_key"), "occurrences", "has_null"
            )
        )
    return _union(frames)


def _child_counts(tables: Mapping[str, DataFrame], child: str, col: str) -> DataFrame:
    """Rows per non-null value of a child column.

    A column that is part of the child's primary key is counted from the
    key groups (rows per distinct key), which the primary-key check builds
    anyway, so the child table is not scanned again for each foreign key.
    """
    keys = PRIMARY_KEYS[child]
    if col in keys:
        source = _key_groups(tables[child], keys).select(col, F.col("occurrences").alias("_rows"))
        counted = F.sum("_rows")
    else:
        source = tables[child].select(col)
        counted = F.count(F.lit(1))
    return source.where(F.col(col).isNotNull()).groupBy(col).agg(counted.cast("long").alias("child_rows"))


def _orphans(tables: Mapping[str, DataFrame], child: str, col: str, parent: str, key: str) -> DataFrame:
    values = _child_counts(tables, child, col)
    parent_keys = tables[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
    return values.join(parent_keys, col, "left_anti")


def check_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null child values without an equal parent key, with their rows."""
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        orphans = _orphans(tables, child, col, parent, key)
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
                "child_rows",
            )
        )
    return _union(frames)


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of every constraint, zero counts included."""
    frames = []
    for name, cols in NOT_NULL.items():
        counts = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("violations")) for c in cols])
            ).alias("s")
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"), F.lit("not_null").alias("check"), "s.columns", "s.violations"
            )
        )
    for name, keys in PRIMARY_KEYS.items():
        bad = _key_groups(tables[name], keys).where((F.col("occurrences") > 1) | F.col("has_null"))
        frames.append(
            bad.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(name).alias("table_name"),
                F.lit("primary_key").alias("check"),
                F.lit(",".join(keys)).alias("columns"),
                "violations",
            )
        )
    for child, col, parent, key in FOREIGN_KEYS:
        orphans = _orphans(tables, child, col, parent, key)
        frames.append(
            orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("check"),
                F.lit(col).alias("columns"),
                "violations",
            )
        )
    return _union(frames).select(*REPORT_COLUMNS)
