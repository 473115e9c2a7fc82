"""Learned match probabilities on held-out checks, and scores that an earlier build already has."""

import pytest
from pyspark.sql import functions as F

from trackreel.operators import linkage
from trackreel.operators.probability import match_probability
from trackreel.operators.verdicts import PAIR, counting_checks
from trackreel.plans.pipeline import Pipeline
from trackreel.plans.warehouse import MergedPipeline
from trackreel.sources.raw import RAW_SCHEMAS, read_raw


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return Pipeline.for_data(spark, sample_dir).pair_features()


@pytest.fixture(scope="module")
def checked(spark, sample_dir):
    return read_raw(spark, sample_dir, "checked_pairs")


def test_held_out_checks(spark, sample_dir, features, checked):
    rows = match_probability(features, checked)
    pairs = Pipeline.for_data(spark, sample_dir).link_candidates().select(*PAIR).distinct()
    assert rows.count() == pairs.count() == rows.join(pairs, PAIR).where("probability between 0 and 1").count()
    last = checked.agg(F.max("round")).first()[0]
    checks = counting_checks(checked)
    held_out = checks.where(F.col("round") == last).join(rows, PAIR).collect()
    yes = [r.probability for r in held_out if r.belongs]
    no = [r.probability for r in held_out if not r.belongs]
    assert len(yes) >= 5 and len(no) >= 5
    assert sum((y > n) + (y == n) / 2 for y in yes for n in no) >= 0.9 * len(yes) * len(no)
    share = checks.where(F.col("round") < last).agg(F.avg(F.col("belongs").cast("int"))).first()[0]
    error = lambda p: sum((p(r) - r.belongs) ** 2 for r in held_out)
    assert error(lambda r: r.probability) < error(lambda r: share) / 2


def test_the_last_round_teaches_nothing(features, checked):
    last = checked.agg(F.max("round")).first()[0]
    turned = checked.withColumn("verdict", F.when(F.col("round") == last, "yes").otherwise(F.col("verdict")))
    a, b = match_probability(features, checked), match_probability(features, turned)
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_too_few_checks_give_one_probability(features, checked):
    assert {r.probability for r in match_probability(features, checked.limit(0)).collect()} == {0.5}
    only_yes = checked.where("round = 1").limit(0).unionByName(checked.withColumn("verdict", F.lit(" YES ")))
    assert len({r.probability for r in match_probability(features, only_yes).collect()}) == 1


def test_a_merge_scores_only_new_texts(spark, odd_dir, tmp_path):
    raw = {name: read_raw(spark, odd_dir, name) for name in RAW_SCHEMAS}
    cut = {name: rows.agg(F.max("src_line")).first()[0] * 6 // 10 for name, rows in raw.items()}
    old = {n: r.where(F.col("src_line") <= cut[n]) for n, r in raw.items()}
    scored = Pipeline(spark, raw=old, root=str(tmp_path / "scored")).title_scores()
    # Scores of an earlier build are marked, so that the merge shows which ones it took over.
    marked = scored.withColumns({c: F.lit(99.5) for c in linkage.SCORE_COLUMNS})
    base = Pipeline(spark, raw=old, root=str(tmp_path / "base"))
    base.store.write("title_scores", marked)
    new = {n: r.where(F.col("src_line") > cut[n]) for n, r in raw.items()}
    merged = MergedPipeline(spark, base, new, root=str(tmp_path / "merged"))
    texts = ["_track", "_primary", "_original"]
    scores = merged.title_scores()
    assert scores.count() == scores.select(*texts).distinct().count() > marked.count() > 0
    assert scores.join(marked, texts, "left_semi").where("partial_primary != 99.5").count() == 0
    whole = Pipeline.for_data(spark, odd_dir).title_scores()
    new_scores = scores.join(marked, texts, "left_anti")
    assert new_scores.exceptAll(whole).count() == 0
