import os

import pytest
from pyspark.sql import functions as F

from trackreel.llm import jobs, toxicity


def test_backoff_is_a_distribution():
    shared = toxicity.shared_backoff({"12abcde", "12xbcde", "12abcdf", "12zzcdf", "12qwcdg"})
    assert sum(p for s, p in shared.items() if s.startswith("2abcd")) <= 1
    assert all(0 < p < 1 for p in shared.values())


def test_rare_expressions_give_no_evidence():
    models = toxicity.class_models({"aaaaaaa": 5}, {"aaaaaaa": 5})
    assert models.word("zzz") == 0 and abs(models.known["aaaaaaa"]) < 1e-9


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.toxicity_scores(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id")
    counts = {tuple(r)[:2]: r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    # About three in ten of the toxic labels stand at texts without any toxic expression.
    assert counts[0, 0] >= 0.98 * (counts[0, 0] + counts.get((0, 1), 0)), counts
    assert counts[1, 1] >= 0.5 * (counts[1, 1] + counts.get((1, 0), 0)), counts


def test_odd_rows(spark, odd_dir):
    docs = spark.createDataFrame(
        [(1, "fine words", 1), (1, "fine words", 2), (None, None, 3), (4, "", 4)], "doc_id long, text string, score int"
    )
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
    assert rows[0] == rows[1] and [r.held_out for r in rows if r.doc_id is None] == [True]
    none = toxicity.toxicity_scores(docs.limit(0), labels.where(F.lit(False)))
    assert none.count() == 0
