"""Every stage of the batch job against the plain-Python statement of its
rules, on the small dirty tables (nulls, repeated rows, repeated keys)."""

from collections import Counter

import pytest

import bruteforce as bf
from trackreel.operators import linkage
from trackreel.plans.pipeline import Pipeline


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def rows_of(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dicts_of(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module")
def pipeline(spark, odd_dir):
    return Pipeline(spark, odd_dir)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return bf.build(odd_dir)


def test_exact_join_and_candidates(pipeline, expected):
    ex = pipeline.tracks_credits_exact()
    assert rows_of(ex, ex.columns) == dicts_of(expected["exact"], ex.columns)
    cand = pipeline.link_candidates()
    assert rows_of(cand, cand.columns) == dicts_of(expected["candidates"], cand.columns)


def test_matches(pipeline, expected):
    inc = pipeline.inclusion_matches()
    assert rows_of(inc, inc.columns) == dicts_of(expected["inclusion"], inc.columns)
    fz = pipeline.fuzzy_matches()
    assert rows_of(fz, fz.columns) == dicts_of(expected["fuzzy"], fz.columns)
    fo = pipeline.fuzzy_only_matches()
    assert rows_of(fo, fo.columns) == dicts_of(expected["fuzzy_only"], fo.columns)
    links = pipeline.link_tracks_titles()
    assert rows_of(links, bf.LINK) == Counter({tuple(_norm(v) for v in t): 1 for t in expected["links"]})


def test_fact(pipeline, expected):
    fact = pipeline.fact_track_title()
    got = Counter(tuple(_norm(v) for v in r) for r in fact.collect())
    assert got == Counter({tuple(_norm(v) for v in t): 1 for t in expected["warehouse"]["fact"]})


def test_fact_name_lookup(pipeline, expected):
    wh = bf.warehouse(expected["exact"], expected["links"], track_lookup="name")
    got = Counter(tuple(_norm(v) for v in r) for r in pipeline.fact_track_title_name_lookup().collect())
    assert got == Counter({tuple(_norm(v) for v in t): 1 for t in wh["fact"]})
    default = {tuple(r) for r in pipeline.fact_track_title().collect()}
    assert default <= {tuple(r) for r in pipeline.fact_track_title_name_lookup().collect()}


def test_prepared_candidates_match_like_plain_ones(pipeline):
    """What is derived once for each track or title is what the matchers derive from a pair."""
    plain, prepared = pipeline.link_candidates(), pipeline.prepared_candidates()
    assert "_released" in prepared.columns and "_released" not in plain.columns
    for dates in ["keep", "drop"]:
        for match in [linkage.inclusion_matches, lambda c, d: linkage.fuzzy_matches(c, partial_dates=d)]:
            assert Counter(match(prepared, dates).collect()) == Counter(match(plain, dates).collect())
