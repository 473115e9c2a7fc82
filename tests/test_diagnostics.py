"""Sketches, rejects, clusters and fits against exact computations."""

import math

import numpy as np

import bruteforce as bf


def test_components_on_a_long_chain(spark):
    from trackreel.operators.graph import bipartite_components

    # A made-up path graph a0 - t0 - a1 - t1 - ... reaches one component.
    n = 40
    edges = [(i, i) for i in range(n)] + [(i + 1, i) for i in range(n - 1)]
    df = spark.createDataFrame(edges, "a long, t long")
    got = {r.a: r.component for r in bipartite_components(df, "a", "t").collect()}
    assert got == {i: 0 for i in range(n)}
    two = spark.createDataFrame([(5, 1), (7, 1), (9, 2)], "a long, t long")
    assert {r.a: r.component for r in bipartite_components(two, "a", "t").collect()} == {5: 5, 7: 5, 9: 9}
