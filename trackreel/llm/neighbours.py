"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is rotated by a random orthogonal matrix and kept as the signs of its components,
with its length and the inner product of its code with itself as correction scalars. These
estimate any inner product within a known error; only vectors whose upper bound reaches the
best lower bounds of a query are reranked on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and queries in a block. A task holds one of each.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 2048

#: Error bounds are so many standard deviations of the estimate.
DEVIATIONS = 4.0

#: Neighbours of each query.
NEAREST = 20


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of a matrix of vectors, with their correction scalars."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.dimensions = vectors.shape[1]
        self.lengths = np.linalg.norm(vectors, axis=1)
        turned = vectors @ turn / self.lengths[:, None]
        self.bits = np.packbits(turned > 0, axis=1)
        self.alignment = np.abs(turned).sum(axis=1) / np.sqrt(self.dimensions)

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with unit ``queries`` that are already rotated, and their errors.

        Both have a row for each query. The code of a vector is a corner of the unit cube; the
        part of the query that the code misses is random in direction, which bounds the error.
        """
        signs = np.unpackbits(self.bits, axis=1, count=self.dimensions).astype(np.float32) * 2 - 1
        products = queries.astype(np.float32) @ signs.T / np.sqrt(self.dimensions)
        missed = np.sqrt(np.maximum(0, 1 - self.alignment**2)) / self.alignment
        error = DEVIATIONS * missed / np.sqrt(max(1, self.dimensions - 1))
        return products * (self.lengths / self.alignment), self.lengths * error


def rerank(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int
) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of ``vectors`` to each query, without the query's own id; ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    codes = Codes(vectors, turn)
    lengths = np.linalg.norm(queries, axis=1)
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        estimate, error = codes.estimates(queries[part] @ turn / lengths[part, None])
        own = ids[None, :] == query_ids[part, None]
        lower = np.where(own, -np.inf, estimate - error)
        bar = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
        for i, chosen in enumerate((estimate + error >= bar[:, None]) & ~own, start):
            at = np.flatnonzero(chosen)
            scores = vectors[at] @ queries[i]
            best = np.argsort(-scores, kind="stable")[:k]
            yield pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at[best]], "score": scores[best]})


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector as doubles) of rows with an id and a finite, non-zero vector without nulls."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col(key).alias("id"), x.alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull() & finite & F.exists("x", lambda c: c != 0)
    )


def nearest(
    vectors: DataFrame, is_query: str, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows to each row that fulfils the SQL condition ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision.
    Rows with a null, zero or non-finite vector take no part; a query with fewer candidates
    gets all of them; equal scores go to the smaller id. Vectors are compared with those of
    their own length. Repeated rows with one id are repeated candidates.

    Candidates and queries are dealt into blocks of bounded size, and every block of queries
    meets every block of candidates in a task of its own.
    """
    own = usable(vectors, key, vector).withColumn("size", F.size("x"))
    asked = own.where(F.expr(is_query.replace(key, "id")))
    n_candidates, n_queries = own.count(), asked.count()
    blocks, query_blocks = -(-n_candidates // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    # Each row goes to its own block of one side and to all blocks of the other side.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    candidates = own.withColumn("block", deal(blocks, 1)).withColumn("query_block", every(query_blocks))
    queries = asked.withColumn("query_block", deal(query_blocks, 2)).withColumn("block", every(blocks))
    group = ("size", "block", "query_block")

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if asked.empty or there.empty:
            return empty
        matrices = [np.vstack(side["x"].to_numpy()) for side in (asked, there)]
        turn = rotation(matrices[0].shape[1])
        found = rerank(asked["id"].to_numpy(), matrices[0], there["id"].to_numpy(), matrices[1], turn, k)
        return pd.concat([empty, *found])

    found = (
        queries.groupBy(*group)
        .cogroup(candidates.groupBy(*group))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    # Of each block only k rows a query remain, so few rows of a query meet here.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v")))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "b"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("b.v").alias("vec_id"), (-F.col("b.s")).alias("score"))
    )
