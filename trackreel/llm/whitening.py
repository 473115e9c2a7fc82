"""Whitening of vectors: uncorrelated components of unit variance.

The covariance of all distinct vectors is split by spectral divide and conquer. The polar factor
of the covariance, shifted to the middle of its spectrum, is its matrix sign; that gives the
projector onto the eigenvectors above the shift. Both invariant subspaces are split in the same
way until each holds a single component. The polar factor comes from the QDWH iteration, which
needs only QR decompositions. The components are then sent to all tasks to whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackreel.llm.sums import summed
from trackreel.llm.texts import stored

#: An entry c becomes the integer floor(STEPS * c) + ORIGIN, so that sums over all rows are exact.
STEPS, ORIGIN = 64, 1_000_000

#: Entries beyond this size have no exact sums; vectors that hold one take no part.
LARGEST_ENTRY = float(2**30)

#: Components that are kept, and the least share of all variance that makes one.
KEPT, LEAST_SHARE = 16, 1e-11


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the dynamically weighted Halley iteration."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = np.finfo(float).eps  # lower bound of x's singular values, which rise to one
    for _ in range(12):
        spread = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + spread)
        p = root + np.sqrt(8 - 4 * spread + 8 * (2 - least**2) / (least**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        least = min(1.0, least * (p + q * least**2) / (1 + r * least**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - least < 1e-15 and moved < 1e-8:  # convergence is cubic, so the next step would change nothing
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[float, int, np.ndarray]:
    """(error, size, basis): the first ``size`` columns of the basis span the eigenvectors above ``shift``."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    size = int(round(np.trace(projector)))
    if not 0 < size < n:
        return np.inf, size, np.eye(n)
    draw = np.random.default_rng(n).standard_normal((n, size))
    basis = np.linalg.qr(projector @ (projector @ draw), mode="complete")[0]
    return float(np.linalg.norm(basis[:, size:].T @ a @ basis[:, :size])), size, basis


def components(a: np.ndarray, kept: int) -> np.ndarray:
    """Unit eigenvectors of the ``kept`` greatest eigenvalues of a symmetric matrix, greatest first, as columns."""
    rounding = 8 * len(a) * np.finfo(float).eps * np.linalg.norm(a)

    def of(part: np.ndarray, wanted: int) -> np.ndarray:
        n, middle = len(part), np.trace(part) / len(part)
        if n == 1 or np.linalg.norm(part - middle * np.eye(n)) <= rounding:
            return np.eye(n)
        diagonal = np.sort(np.diag(part))
        # Eigenvalues lie on both sides of their mean, so it always splits. The middle of the diagonal
        # splits more evenly. A shift too close to an eigenvalue shows in the error: then the next one is tried.
        shifts = [(diagonal[(n - 1) // 2] + diagonal[n // 2]) / 2, middle]
        shifts += [middle + t * (end - middle) for t in (0.03, 0.1, 0.3) for end in (diagonal[0], diagonal[-1])]
        best = (np.inf, 0, np.eye(n))
        for shift in shifts:
            best = min(best, _split(part, shift), key=lambda s: s[0])
            if best[0] <= rounding:
                break
        error, size, basis = best
        if error == np.inf:
            return np.eye(n)
        turned = basis.T @ part @ basis
        turned = (turned + turned.T) / 2
        upper = basis[:, :size] @ of(turned[:size, :size], wanted)
        if size >= wanted:
            return upper
        return np.hstack([upper, basis[:, size:] @ of(turned[size:, size:], wanted - size)])

    found = of((a + a.T) / 2, kept)
    order = np.argsort(-np.einsum("ij,ij->j", found, a @ found), kind="stable")
    return found[:, order[:kept]]


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors is whitened by."""

    count: int  #: distinct vectors
    sums: np.ndarray  #: their exact sum in each dimension, in integer steps
    axes: np.ndarray  #: components as columns, each divided by its standard deviation
    explained: np.ndarray  #: each component's share of all variance
    identity_error: float  #: greatest deviation of the whitened vectors' covariance from the identity


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


def in_steps(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with ``__steps``, the vector in integer steps, of those rows that can take part."""
    c = F.col(vector).cast("array<double>")
    fits: Column = F.forall(c, lambda x: F.coalesce(F.abs(x) <= LARGEST_ENTRY, F.lit(False)) & ~F.isnan(x))
    steps = F.transform(c, lambda x: F.floor(x * STEPS) + ORIGIN)
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fits).withColumn("__steps", steps)


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smaller one on a tie; 0 if there are none."""
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    row = lengths.agg(F.max_by("n", F.struct("count", -F.col("n"))).alias("n")).first()
    return row.n or 0


def fit(vectors: DataFrame, vector: str = "embedding", kept: int = KEPT) -> Whitening:
    """Finds the components of ``vectors``, each distinct vector counted once however often it occurs.

    Null vectors, empty ones, those with null, non-finite or giant entries and those of another
    length than most take no part. A table with fewer than two distinct vectors has no components;
    directions without variance are none either.
    """
    width = usual_length(vectors, vector)
    distinct = stored(in_steps(vectors, vector).where(F.size(vector) == width).select("__steps").distinct())

    def totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total += np.append(_matrix(batch.column(0), width).sum(axis=0), len(batch))
        return total

    *sums, count = summed(distinct, totals, (width + 1,), int).tolist()
    sums, count = np.array(sums, np.int64), int(count)

    def products(axes: np.ndarray) -> np.ndarray:
        """Covariance of the centred vectors along ``axes``."""
        shape = (axes.shape[1], axes.shape[1])

        def fold(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(shape)
            for batch in batches:
                centred = (count * _matrix(batch.column(0), width) - sums) / count @ axes
                total += centred.T @ centred
            return total

        return summed(distinct, fold, shape) / max(count, 1)

    covariance = products(np.eye(width))
    variance = float(np.trace(covariance))
    if not variance:
        return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    found = components(covariance, min(kept, width))
    spread = np.einsum("ij,ij->j", found, covariance @ found)
    found, spread = found[:, spread > LEAST_SHARE * variance], spread[spread > LEAST_SHARE * variance]
    axes = found / np.sqrt(spread)
    error = float(np.abs(products(axes) - np.eye(len(spread))).max())
    return Whitening(count, sums, axes, spread / variance, error)


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares of each row of integers; None where one doesn't fit into 64 bits."""
    rough = np.square(rows.astype(float)).sum(axis=1)
    if not len(rows) or rough.max() < 2.0**62:
        return np.square(rows).sum(axis=1).tolist()
    exact = [sum(x * x for x in row) for row in rows.tolist()]
    return [x if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` that can take part, with ``whitened`` and ``deviation``; old columns of these names go.

    ``whitened`` has a number for each component, greatest variance first. ``deviation`` is the
    exact squared distance from the mean of the distinct vectors, in steps times their number
    (null if it is too great for 64 bits).
    """
    width = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    rows = in_steps(vectors, vector).where(F.size(vector) == width).drop("whitened", "deviation")
    rows = rows.select(*[c for c in rows.columns if c != "__steps"], "__steps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            away = m.count * _matrix(batch.column(batch.num_columns - 1), width) - m.sums
            made = (away / max(m.count, 1) @ m.axes).ravel()
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * m.axes.shape[1]
            columns = [pa.ListArray.from_arrays(offsets, made), pa.array(squared_lengths(away), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    schema = rows.drop("__steps").withColumns({"whitened": F.array(F.lit(0.0)), "deviation": F.lit(0).cast("long")}).schema
    names = schema.names
    return rows.mapInArrow(run, schema)


def whitening_report(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each vector and component, with the component's share of the variance and the fit's quality."""
    vectors = vectors.select(key, vector)
    model = fit(vectors, vector)
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return (
        whiten(vectors, model, vector)
        .select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            key,
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
