"""The four sources as they are delivered: text files without line numbers.

The track export is comma-separated text whose quoted fields may hold line breaks; the three
catalogue extracts are tab-separated without quoting. "First line" rules need the order of the
lines, which Spark's readers don't keep, since they deal parts of files out to tasks. So each
row is stored with the file and the part of the file that it comes from, and its number within
the task; from these follows its line number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackreel.sources.raw import RAW_SCHEMAS, read_csv, read_tsv

LINE = "src_line"

_PLACE = {"_file": "_metadata.file_path", "_block": "_metadata.file_block_start"}


def delivered_schema(name: str) -> T.StructType:
    """The declared columns of a source, without the line number."""
    return T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name != LINE])


def read_delivery(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Rows of a delivered file, or of a folder of them, with their place in it.

    One task reads a comma-separated file, as only reading from its start tells which line
    breaks are quoted; large exports should come in several files. Tab-separated files are
    split among tasks.
    """
    schema = delivered_schema(name)
    rows = read_csv(spark, path, schema, **_PLACE) if name == "tracks" else read_tsv(spark, path, schema, **_PLACE)
    return rows.withColumn("_row", F.monotonically_increasing_id())


def number_lines(stored: DataFrame) -> DataFrame:
    """Stored rows of ``read_delivery`` with their line number in place of the place columns.

    Lines count from 1 through all files by name. ``stored`` must have been written, so that
    both of its uses see the same places. The parts' line counts are few, one row for each part
    of a file that a task read, so they go to every task: dealing out the rows by part instead
    would bring each part, and all of a comma-separated file, back into one task.
    """
    parts = stored.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_file").alias("_f"), F.col("_block").alias("_b"), "_first",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
    )
    placed = stored.join(F.broadcast(parts), (F.col("_file") == F.col("_f")) & (F.col("_block") == F.col("_b")))
    line = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return placed.withColumn(LINE, line).drop("_file", "_block", "_row", "_f", "_b", "_first", "_before")


def numbered_deliveries(
    spark: SparkSession, paths: dict[str, str], store: Callable[[str, Callable[[], DataFrame]], DataFrame]
) -> dict[str, DataFrame]:
    """The four raw tables from the files in ``paths``; ``store`` writes a named table once and reads it back."""
    return {
        name: number_lines(store(f"delivered_{name}", lambda: read_delivery(spark, name, path)))
        for name, path in paths.items()
    }
