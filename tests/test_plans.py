"""Physical plans: no Cartesian products, pruned scans, dedup without
windows, and Python only where pairs are scored."""

import contextlib
import inspect
import io
import re

import pytest

from trackreel.functions.text import clean_text
from trackreel.operators import cleaning, linkage
from trackreel.plans.pipeline import Pipeline


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def pipeline(spark, sample_dir):
    return Pipeline.for_data(spark, sample_dir)


def test_dedup_is_an_aggregation_not_a_window(pipeline):
    for df in [cleaning.clean_tracks(pipeline.raw["tracks"]), cleaning.clean_titles(pipeline.raw["titles"]),
               cleaning.clean_people(pipeline.raw["people"])]:
        p = plan(df)
        assert "Window" not in p
        assert "HashAggregate" in p or "ObjectHashAggregate" in p or "SortAggregate" in p


def test_scans_read_only_needed_columns(pipeline, spark, sample_dir):
    p = plan(cleaning.clean_ratings(pipeline.raw["ratings"]).select("tconst"))
    assert "ReadSchema" in p
    p = plan(pipeline.raw["tracks"].where("popularity >= 85").select("id"))
    assert "PushedFilters: [IsNotNull(popularity), GreaterThanOrEqual(popularity,85)]" in p
    assert "ReadSchema: struct<popularity:int,id:string>" in p


def test_python_runs_only_in_scoring(pipeline):
    assert "ArrowEvalPython" not in plan(linkage.inclusion_matches(pipeline.link_candidates()))
    assert "ArrowEvalPython" in plan(linkage.fuzzy_matches(pipeline.link_candidates()))
    assert "BatchEvalPython" not in plan(linkage.fuzzy_matches(pipeline.link_candidates()))


def _windows(text):
    """Argument lines of the Window nodes of a formatted plan."""
    blocks = text.split("\n\n")
    return [b for b in blocks if re.match(r"\(\d+\) Window$", b.strip().split("\n")[0].strip())]


def _groups(arguments):
    """Number of top-level bracket groups: expressions, [partition,] order."""
    depth, groups = 0, 0
    for ch in arguments:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def _unpartitioned(text):
    lines = [line for b in _windows(text) for line in b.split("\n") if line.startswith("Arguments:")]
    return [line for line in lines if _groups(line) < 3]


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import functions as F

    from trackreel.operators.keys import dense_key

    found = _unpartitioned(plan(dense_key(spark.range(10), [F.col("id")], "k")))
    assert found and all("_part" in line for line in found)


def test_a_lookup_by_name_shuffles_no_rows_that_it_repeats(pipeline):
    """Nothing is shuffled or grouped after the tracks are looked up, whose number of rows may be the square of the matches'."""
    steps = pipeline.fact_track_title_name_lookup()._jdf.queryExecution().optimizedPlan().toString()
    first = re.search(r"Join|Aggregate", steps)
    assert first and first[0] == "Join" and "release_date" in steps[: steps.index("Aggregate")]


def test_text_is_stripped_once(pipeline):
    cleaned = pipeline.raw["tracks"].select(clean_text("artist"))
    assert len(re.findall(r"\btrim\(", cleaned._jdf.queryExecution().optimizedPlan().toString())) == 1
