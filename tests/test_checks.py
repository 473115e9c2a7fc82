"""Constraint listings against plain-Python checks of the built tables."""

from collections import Counter

import pytest

import bruteforce as bf
from trackreel.operators import quality
from trackreel.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Pipeline.for_data(spark, odd_dir).tables()


@pytest.fixture(scope="module")
def rows(tables):
    return {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}


def key_text(row, cols):
    return "|".join("" if row[c] is None else str(row[c]) for c in cols)


def test_not_null_listing(tables, rows):
    expected = set()
    for name, cols in quality.NOT_NULL.items():
        for r in rows[name]:
            for c in cols:
                if r[c] is None:
                    expected.add((name, key_text(r, quality.PRIMARY_KEYS[name]), c))
    assert {tuple(r) for r in quality.check_not_null(tables).collect()} == expected


def test_primary_key_listing(tables, rows):
    expected = set()
    for name, keys in quality.PRIMARY_KEYS.items():
        counts = Counter(tuple(r[k] for k in keys) for r in rows[name])
        for key, n in counts.items():
            if n > 1 or any(v is None for v in key):
                expected.add((name, "|".join("" if v is None else str(v) for v in key), n, any(v is None for v in key)))
    assert {tuple(r) for r in quality.check_primary_key(tables).collect()} == expected


def test_foreign_key_listing_and_report(tables, rows):
    expected = set()
    for child, col, parent, key in quality.FOREIGN_KEYS:
        parents = {r[key] for r in rows[parent]}
        counts = Counter(r[col] for r in rows[child] if r[col] is not None and r[col] not in parents)
        expected |= {(child, col, str(v), n) for v, n in counts.items()}
    assert {tuple(r) for r in quality.check_foreign_key(tables).collect()} == expected
    report = {(r.table_name, r.check, r.columns): r.violations for r in quality.constraint_report(tables).collect()}
    for name, cols in quality.NOT_NULL.items():
        for c in cols:
            assert report[(name, "not_null", c)] == sum(r[c] is None for r in rows[name])
    for child, col, _, _ in quality.FOREIGN_KEYS:
        assert report[(child, "foreign_key", col)] == sum(n for (t, c, _, n) in expected if (t, c) == (child, col))
