"""Stage outputs: committed attempts are reused, uncommitted ones ignored."""

from trackreel.sources.stages import StageStore


def test_committed_attempts_are_reused_and_uncommitted_ignored(spark, tmp_path):
    root = str(tmp_path / "stages")
    calls = []

    def build(value):
        def run():
            calls.append(value)
            return spark.createDataFrame([(value,)], "v long")
        return run

    first = StageStore(spark, root)
    assert [r.v for r in first.get("numbers", build(1)).collect()] == [1]
    # A later attempt that never committed: data files without the marker.
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marker, "false")
    try:
        spark.createDataFrame([(99,)], "v long").write.parquet(f"{root}/numbers/{'9' * 15}-crashed")
    finally:
        spark.conf.unset(marker)
    second = StageStore(spark, root)
    assert [r.v for r in second.get("numbers", build(2)).collect()] == [1]
    assert calls == [1]
    fresh = StageStore(spark, root, reuse=False)
    assert [r.v for r in fresh.get("numbers", build(3)).collect()] == [3]
    assert [r.v for r in StageStore(spark, root).get("numbers", build(4)).collect()] == [3]
