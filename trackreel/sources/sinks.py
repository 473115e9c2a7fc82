"""Sinks: load-type conformance, CSV hand-off folders and a JDBC load.

Warehouse keys are text in the relational target, years and minutes are
doubles, the adult flag is a boolean and release dates are dates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackreel.operators.quality import WAREHOUSE_TABLES

# Load type of every warehouse column that is not kept as it is.
_LOAD_TYPES: dict[str, dict[str, str]] = {
    "dim_artist": {"key_artist": "string", "birth_year": "double", "death_year": "double"},
    "dim_track": {"key_track": "string", "duration_minutes": "double", "release_date": "date", "key_artist": "string"},
    "dim_title": {
        "is_adult": "boolean", "runtime_minutes": "double", "start_year": "double",
        "end_year": "double", "key_artist": "string",
    },
    "dim_genre": {"key_genre": "string"},
    "dim_profession": {"key_profession": "string"},
    "bridge_genre": {"key_genre": "string"},
    "bridge_profession": {"key_artist": "string", "key_profession": "string"},
    "fact_track_title": {
        "key_track": "string", "key_artist": "string", "popularity": "int",
        "average_voting": "double", "number_of_votes": "double", "fuzzy_match": "double",
    },
}

# Stage CSV headers of the hand-off folders, in column order:
# (header, source column) pairs.
CSV_HEADERS: dict[str, list[tuple[str, str]]] = {
    "matches": [
        ("track_name", "track_name"), ("primaryName", "primaryName"), ("tconst", "tconst"),
        ("popularity", "popularity"), ("averageRating", "averageRating"), ("numVotes", "numVotes"),
        ("fuzzy_score", "fuzzy_score"),
    ],
    "dim_artist": [("Artist", "artist_name"), ("BirthYear", "birth_year"), ("DeathYear", "death_year"),
                   ("KeyArtist", "key_artist")],
    "dim_genre": [("Genre", "genre"), ("KeyGenre", "key_genre")],
    "dim_profession": [("Profession", "profession"), ("KeyProfession", "key_profession")],
    "bridge_genre": [("KeyTitle", "key_title"), ("KeyGenre", "key_genre")],
    "bridge_profession": [("KeyArtist", "key_artist"), ("KeyProfession", "key_profession")],
    "fact_track_title": [
        ("KeyTrack", "key_track"), ("KeyTitle", "key_title"), ("KeyArtist", "key_artist"),
        ("TrackPopularity", "popularity"), ("TitleAverageRating", "average_voting"),
        ("TitleNumVotes", "number_of_votes"), ("FuzzyScore", "fuzzy_match"),
    ],
    "dim_track": [
        ("Track", "track_name"), ("DurationMinutes", "duration_minutes"), ("SpotifyURL", "spotify_url"),
        ("Album", "album"), ("ReleaseDate", "release_date"), ("KeyArtist", "key_artist"), ("KeyTrack", "key_track"),
    ],
    "dim_title": [
        ("KeyTitle", "key_title"), ("Title", "title"), ("OriginalTitle", "original_title"), ("IsAdult", "is_adult"),
        ("RuntimeMinutes", "runtime_minutes"), ("Type", "type"), ("StartYear", "start_year"),
        ("EndYear", "end_year"), ("KeyArtist", "key_artist"),
    ],
}


def conform_table(name: str, df: DataFrame) -> DataFrame:
    """Cast a warehouse table's columns to their load types.

    Integral keys become their decimal text (``123``, never ``123.0``).
    """
    casts = _LOAD_TYPES.get(name, {})
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


# All text comes back as it was: white space at the ends stays, and an empty
# text is written as "" while null is an empty field.
_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark takes a field that equals this for null. A field without any text gets
# it too, so only an unquoted empty field is null.
_NO_FIELD = "\u0000null"


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Headered CSV; fields with commas, quotes or line breaks are quoted and
    inner quotes doubled; null is an empty field."""
    df.write.mode("errorifexists").options(**_CSV).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    options = {**_CSV, "emptyValue": "", "nullValue": _NO_FIELD, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def csv_frame(file_set: str, df: DataFrame) -> DataFrame:
    """The table with its hand-off header names, in header order."""
    return df.select(*[F.col(src).alias(header) for header, src in CSV_HEADERS[file_set]])


def _contents(df: DataFrame) -> DataFrame:
    """Number of rows and a checksum that doesn't depend on their order."""
    return df.agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")), F.lit(0)).cast("string").alias("checksum"),
    )


def export_stage_csv(spark: SparkSession, frames: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write every file set as a CSV folder under ``target``, read it back and count its rows.

    Raises an error if a folder doesn't hold exactly the rows of its table.
    """
    checks = None
    for file_set, df in frames.items():
        out = csv_frame(file_set, df)
        path = f"{target.rstrip('/')}/{file_set}"
        write_csv_folder(out, path)
        back = _contents(read_csv_folder(spark, path, out.schema))
        both = back.unionByName(_contents(out)).agg(
            F.max("data_rows").alias("data_rows"), F.count_distinct("data_rows", "checksum").alias("_versions")
        )
        c = both.select(F.lit(file_set).alias("file_set"), "data_rows", "_versions")
        checks = c if checks is None else checks.unionByName(c)
    rows = checks.collect()  # one for each file set
    changed = [r.file_set for r in rows if r["_versions"] != 1]
    if changed:
        raise RuntimeError(f"exported rows differ from their tables: {', '.join(changed)}")
    return spark.createDataFrame([(r.file_set, r.data_rows) for r in rows], "file_set string, data_rows long")


def load_warehouse_jdbc(tables: Mapping[str, DataFrame], url: str, properties: dict[str, str]) -> None:
    """Append the eight conformed tables to a relational target, parents
    first, after the caller has emptied it.

    Overwrite mode is not used: it would drop the target tables and their
    constraints.  Rows are sent in batches from the executors.
    """
    for name in WAREHOUSE_TABLES:
        conform_table(name, tables[name]).write.jdbc(url, name, mode="append", properties=properties)
