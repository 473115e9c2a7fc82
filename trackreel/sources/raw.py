"""Declared schemas and readers for the four raw deliveries.

The catalogue extracts carry numbers as text that may be junk, so every
catalogue column is read as text and parsed later by the cleaning jobs.
``src_line`` is the line position of a row in its delivery; it gives file
order, which decides every "first row" rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


TRACKS_SCHEMA = _schema(
    "track_name string, artist string, album string, release_date string, popularity int, "
    "spotify_url string, id string, duration_min double, src_line bigint"
)
TITLES_SCHEMA = _schema(
    "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, "
    "startYear string, endYear string, runtimeMinutes string, genres string, src_line bigint"
)
RATINGS_SCHEMA = _schema("tconst string, averageRating string, numVotes string, src_line bigint")
PEOPLE_SCHEMA = _schema(
    "nconst string, primaryName string, birthYear string, deathYear string, "
    "primaryProfession string, knownForTitles string, src_line bigint"
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "tracks": TRACKS_SCHEMA,
    "titles": TITLES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "people": PEOPLE_SCHEMA,
}

#: Tables about the deliveries: when lines came in, and track-title pairs that people checked.
ARRIVALS_SCHEMA = T.StructType([T.StructField("src_line", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())])
CHECKED_PAIRS_SCHEMA = _schema("check_id bigint, track_line bigint, tconst string, round int, verdict string")

#: Lines of a written CSV file. One task reads a whole file, as its line breaks may be quoted.
CSV_LINES = 1_000_000

_SCHEMAS = {**RAW_SCHEMAS, "track_arrivals": ARRIVALS_SCHEMA, "checked_pairs": CHECKED_PAIRS_SCHEMA}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw delivery, or a table about them, from Parquet under its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(raw_path(data_dir, name))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **more: str) -> DataFrame:
    """Read headered comma-separated text under a declared schema.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; an empty field is null, quoted or not.  ``more`` names further
    columns by what Spark calls them, such as ``_metadata.file_path``.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(
        *[F.nullif(F.col(n), F.lit("")).alias(n) if n in texts else F.col(n) for n in schema.names],
        *[F.col(source).alias(n) for n, source in more.items()],
    )


def read_tracks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered track export that carries its line numbers."""
    return read_csv(spark, path, TRACKS_SCHEMA)


def write_tracks_csv(df: DataFrame, path: str) -> None:
    """Write tracks as headered CSV files that :func:`read_tracks_csv` reads back.

    Every partition makes its own files, of bounded length. Their names keep the order of sorted rows.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_LINES)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_tsv(
    spark: SparkSession, path: str, schema: T.StructType, null_token: str = "\\N", **more: str
) -> DataFrame:
    """Read headered tab-separated text under a declared schema.

    Lines are split on tabs with no quoting or escaping, so quote characters
    are ordinary text; only ``null_token`` is null and an empty field stays
    empty text.  Non-text columns are cast from their text.  ``more`` names
    further columns by what Spark calls them, such as ``_metadata.file_path``.
    """
    header = "\t".join(f.name for f in schema.fields)
    lines = spark.read.text(path).where(F.col("value") != header)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = fields.getItem(i)
        value = F.when(raw != F.lit(null_token), raw)
        cols.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType)).alias(f.name))
    return lines.select(*cols, *[F.col(source).alias(n) for n, source in more.items()])


def read_titles_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a title catalogue delivered as TSV with ``\\N`` nulls.

    A title that opens with a quote character cannot swallow the next tab.
    """
    return read_tsv(spark, path, TITLES_SCHEMA)
