import os

import numpy as np

from trackreel.llm import jobs, neighbours


def brute_force(ids, vectors, asked, k):
    found = {}
    for q in asked:
        scores = sorted((-float(vectors[i] @ vectors[q]), ids[i]) for i in range(len(ids)) if i != q)
        found[ids[q]] = [i for _, i in scores[:k]]
    return found


def lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_against_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    want = brute_force(ids, vectors, [i for i, x in enumerate(ids) if x % 20 == 0], 20)
    got = lists(jobs.nearest_embeddings(spark, data_dir).collect())
    assert got.keys() == want.keys()
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.99 * 20 * len(want)


def test_odd_vectors_and_ties(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1.0, 0.0]),
        (20, [0.0, 1.0]),
        (4, None),
        (5, [0.0, 0.0]),
        (6, [float("nan"), 1.0]),
        (7, [None, 1.0]),
        (40, [float("inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = lists(neighbours.nearest(table, "vec_id % 20 = 0", k=3).collect())
    assert got == {0: [2, 1, 3], 20: [0, 1, 2]}
    assert neighbours.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_errors_hold():
    draw = np.random.default_rng(2)
    x, q = draw.standard_normal((2000, 64)) * 3, draw.standard_normal((50, 64))
    turn = neighbours.rotation(64)
    q /= np.linalg.norm(q, axis=1)[:, None]
    estimate, error = neighbours.Codes(x, turn).estimates(q @ turn)
    assert (np.abs(estimate - q @ x.T) <= error).mean() > 0.999
