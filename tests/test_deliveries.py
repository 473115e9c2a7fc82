"""Warehouse jobs over source files as delivered, without line numbers."""

import pytest
from pyspark.sql import functions as F

from trackreel.operators.quality import WAREHOUSE_TABLES
from trackreel.plans.pipeline import Pipeline
from trackreel.sources.deliveries import delivered_schema, number_lines, read_delivery
from trackreel.sources import raw as raw_tables
from trackreel.sources.raw import RAW_SCHEMAS, read_raw, write_tracks_csv


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def write_tsv(rows, path):
    """Tab-separated lines with a header; the values hold no tabs or line breaks."""
    names = rows.columns
    lines = rows.select(F.array_join(F.array(*[F.coalesce(F.col(n), F.lit("\\N")) for n in names]), "\t").alias("value"))
    header = rows.sparkSession.createDataFrame([("\t".join(names),)], "value string")
    header.unionByName(lines).coalesce(1).write.text(path)


@pytest.fixture(scope="module")
def delivered(spark, odd_dir, tmp_path_factory):
    """(paths of the files, raw tables that they were written from)."""
    folder = tmp_path_factory.mktemp("delivered")
    paths, raw = {}, {}
    for name, schema in RAW_SCHEMAS.items():
        rows = read_raw(spark, odd_dir, name)
        for f in schema.fields:
            if f.dataType.simpleString() == "string":
                lossless = F.nullif(f.name, F.lit("")) if name == "tracks" else F.regexp_replace(f.name, r"[\t\r\n]+", " ")
                rows = rows.withColumn(f.name, lossless)
        raw[name] = rows.repartition(1).sortWithinPartitions("src_line").checkpoint()
        paths[name] = str(folder / name)
        (write_tracks_csv if name == "tracks" else write_tsv)(raw[name].drop("src_line"), paths[name])
    return paths, raw


def test_all_tables_equal_those_built_with_line_numbers(spark, delivered, tmp_path):
    paths, raw = delivered
    got, want = Pipeline.for_deliveries(spark, paths), Pipeline(spark, raw=raw, root=str(tmp_path / "numbered"))
    for name in WAREHOUSE_TABLES:
        assert want.tables()[name].count() > 0
        assert same(got.tables()[name], want.tables()[name]), name


def test_lines_are_numbered_in_file_order(spark, delivered, tmp_path):
    """Small parts of files, dealt out to many tasks in another order."""
    paths, raw = delivered
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for name, path in paths.items():
            stored = str(tmp_path / name)
            read_delivery(spark, name, path).write.parquet(stored)
            numbered = number_lines(spark.read.parquet(stored)).orderBy("src_line").collect()
            columns = delivered_schema(name).names
            assert [r.src_line for r in numbered] == list(range(1, len(numbered) + 1))
            assert [tuple(r[c] for c in columns) for r in numbered] == [
                tuple(r[c] for c in columns) for r in raw[name].collect()
            ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_track_export_is_written_in_parts(spark, tmp_path, monkeypatch):
    """A task reads a whole file, so an export is as many files as its length needs."""
    monkeypatch.setattr(raw_tables, "CSV_LINES", 10)
    made = [(f"Song\n{i}", "A, B", None, "2001", i, None, f"id{i}", 2.5, i) for i in range(60)]
    write_tracks_csv(spark.createDataFrame(made, RAW_SCHEMAS["tracks"]).coalesce(2), str(tmp_path / "export"))
    back = raw_tables.read_tracks_csv(spark, str(tmp_path / "export"))
    assert len(back.inputFiles()) >= 6
    assert sorted(tuple(r) for r in back.collect()) == sorted(made)


def test_numbering_lines_brings_no_file_into_one_task(spark, delivered, tmp_path):
    """However large the files are, only their parts' line counts travel."""
    path = delivered[0]["tracks"]
    read_delivery(spark, "tracks", path).write.parquet(str(tmp_path / "stored"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if nothing were small
    try:
        steps = number_lines(spark.read.parquet(str(tmp_path / "stored")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in steps and "SortMergeJoin" not in steps
