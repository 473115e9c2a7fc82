import os

import numpy as np
import pytest

from trackreel.llm import jobs, whitening


def plainly(vectors, kept=16):
    """Whitening by numpy alone: (n, sums, eigenvalues, components as columns) of the distinct vectors."""
    steps = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    centred = distinct - distinct.sum(axis=0) / len(distinct)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return steps, distinct, values[::-1][:kept], axes[:, ::-1][:, :kept], values.sum()


def test_report_equals_numpy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    steps, distinct, values, axes, total = plainly([r.embedding for r in rows])
    n, sums = len(distinct), distinct.sum(axis=0)
    white = (steps - sums / n) @ axes / np.sqrt(values)
    got = jobs.whitened_embeddings(spark, data_dir).toPandas().sort_values(["component", "vec_id"])
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    deviation = [sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist())) for row in steps.tolist()]
    for i, part in got.groupby("component"):
        assert part["vec_id"].tolist() == [r.vec_id for r in rows]
        assert part["deviation"].tolist() == deviation
        assert part["explained"].to_numpy() == pytest.approx(values[i - 1] / total, rel=1e-9)
        sign = np.sign(part["whitened"].to_numpy() @ white[:, i - 1])
        assert part["whitened"].to_numpy() * sign == pytest.approx(white[:, i - 1], abs=1e-6)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 40])
@pytest.mark.parametrize("kind", ["spread", "equal", "few", "steep"])
def test_components_are_eigenvectors(n, kind):
    draw = np.random.default_rng(n)
    basis = np.linalg.qr(draw.standard_normal((n, n)))[0]
    values = {
        "spread": draw.random(n),
        "equal": np.ones(n),
        "few": np.r_[np.ones(1), np.zeros(n - 1)],
        "steep": 10.0 ** -np.arange(n).clip(0, 12),
    }[kind]
    a = basis * values @ basis.T
    found = whitening.components(a, min(n, 16))
    spread = np.diag(found.T @ a @ found)
    assert np.abs(found.T @ found - np.eye(found.shape[1])).max() < 1e-12
    assert spread == pytest.approx(np.sort(values)[::-1][:16], abs=1e-12)
    assert np.abs(a @ found - found * spread).max() < 1e-12


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0], "a"),
        (1, [1.0, 2.0], "a"),
        (2, [3.0, 2.5], None),
        (None, [0.5, -4.0], "b"),
        (3, None, "c"),
        (4, [], "c"),
        (5, [1.0], "c"),
        (6, [None, 1.0], "c"),
        (7, [float("nan"), 1.0], "c"),
        (8, [float("-inf"), 1.0], "c"),
        (9, [1e30, 1.0], "c"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit(table)
    assert model.count == 3 and len(model.explained) == 2 and model.identity_error < 1e-9
    got = whitening.whiten(table, model).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "2", "None"]
    assert got[0].whitened == got[1].whitened and len(got[0].whitened) == 2
    assert whitening.whitening_report(table.limit(0)).count() == 0
    alike = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert whitening.whitening_report(alike).count() == 0
    assert [r.deviation for r in whitening.whiten(alike, whitening.fit(alike)).collect()] == [0, 0]


def test_giant_distances_are_exact_or_null():
    rows = np.array([[3, 4], [2**31, 2**31], [2**32, 1]])
    assert whitening.squared_lengths(rows) == [25, None, None]
    assert whitening.squared_lengths(np.array([[2**31, 2**30 + 1]])) == [2**62 + (2**30 + 1) ** 2]
