"""Rank correlation, running totals and title coverage against plain-Python
computations."""

import math
from collections import defaultdict

import pytest

from trackreel.operators.keys import running_total_before
from trackreel.plans import diagnostics
from trackreel.plans.pipeline import Pipeline

FACT_SCHEMA = (
    "key_track long, key_title string, key_artist long, popularity int, average_voting double, "
    "number_of_votes long, fuzzy_match double"
)


@pytest.fixture(scope="module")
def pipeline(spark, odd_dir):
    return Pipeline.for_data(spark, odd_dir)


@pytest.fixture(scope="module")
def tables(pipeline):
    return pipeline.tables()


def average_ranks(values):
    """1-based ranks, tied values sharing the mean of their positions."""
    order = sorted(values)
    first, count = {}, defaultdict(int)
    for i, v in enumerate(order):
        first.setdefault(v, i)
        count[v] += 1
    return [first[v] + (count[v] + 1) / 2 for v in values]


def pearson(x, y):
    n = len(x)
    if n < 2:
        return None
    mx, my = sum(x) / n, sum(y) / n
    cxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    vx = sum((a - mx) ** 2 for a in x)
    vy = sum((b - my) ** 2 for b in y)
    if vx == 0 or vy == 0:
        return None
    return cxy / math.sqrt(vx * vy)


def spearman(pairs):
    x, y = [p for p, _ in pairs], [r for _, r in pairs]
    return pearson(average_ranks(x), average_ranks(y))


def assert_close(got, expected):
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)


def test_average_ranks_helper():
    assert average_ranks([10, 20, 20, 5]) == [2, 3.5, 3.5, 1]


def test_running_total_across_partitions(spark):
    # Weights spread over many range partitions, with one heavy value.
    data = [(i % 37, i, 1000 if i == 5 else i % 7) for i in range(2000)]
    df = spark.createDataFrame(data, "g int, v int, w int").repartition(16)
    got = running_total_before(df, [df.g, df.v], "w", "before").collect()
    assert len(got) == len(data)
    ordered = sorted(data)
    expected, acc = {}, 0
    for g, v, w in ordered:
        expected[(g, v)] = acc
        acc += w
    assert {(r.g, r.v): r.before for r in got} == expected


def test_title_match_coverage(pipeline):
    rated = [r.asDict() for r in pipeline.rated_titles().collect()]
    linked = {r.tconst for r in pipeline.link_tracks_titles().select("tconst").collect()}
    titles, hits = defaultdict(set), defaultdict(set)
    for r in rated:
        year = r["startYear"]
        g = (r["titleType"], None if year is None else year // 10 * 10)
        titles[g].add(r["tconst"])
        if r["tconst"] in linked:
            hits[g].add(r["tconst"])
    got = {(r.title_type, r.decade): r for r in diagnostics.title_match_coverage(
        pipeline.rated_titles(), pipeline.link_tracks_titles()).collect()}
    assert set(got) == set(titles)
    for g, ids in titles.items():
        assert got[g].rated_titles == len(ids)
        assert got[g].linked_titles == len(hits[g])
        assert got[g].linked_share == round(len(hits[g]) / len(ids), 4)
    assert sum(r.linked_titles for r in got.values()) == len(linked & {r["tconst"] for r in rated})


def test_title_match_coverage_counts_each_title_once(spark):
    # Made-up titles: one matched by three tracks, one unmatched, one without a year.
    rated = spark.createDataFrame(
        [("t1", "movie", 1994), ("t2", "movie", 1999), ("t3", "short", None)],
        "tconst string, titleType string, startYear int",
    )
    links = spark.createDataFrame([("t1",), ("t1",), ("t1",), ("t3",)], "tconst string")
    got = {(r.title_type, r.decade): (r.rated_titles, r.linked_titles, r.linked_share)
           for r in diagnostics.title_match_coverage(rated, links).collect()}
    assert got == {("movie", 1990): (2, 1, 0.5), ("short", None): (1, 1, 1.0)}
