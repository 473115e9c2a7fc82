"""The same input gives the same warehouse, keys included, whatever the
number of shuffle partitions or input splits."""

from trackreel.operators.quality import WAREHOUSE_TABLES
from trackreel.plans.pipeline import Pipeline
from trackreel.sources.raw import read_all_raw


def test_partition_counts_do_not_change_results(spark, odd_dir, tmp_path):
    reference = Pipeline.for_data(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        raw = {name: df.repartition(5) for name, df in read_all_raw(spark, odd_dir).items()}
        other = Pipeline(spark, root=str(tmp_path / "other"), raw=raw)
        for name in WAREHOUSE_TABLES:
            a, b = reference.tables()[name], other.tables()[name]
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert other.link_tracks_titles().exceptAll(reference.link_tracks_titles()).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
