"""Whether popular tracks go with better-rated titles when all else about the titles is equal."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms whose effect is reported; the titles' types and genres are held equal besides.
TERMS = ["popularity", "start_year", "log_votes"]

_RESULT = "term string, coefficient double, std_error double, fact_rows long, titles long"


def _solved(products: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least-squares solution from sums of products; of terms that repeat others, the smallest one."""
    scale = np.sqrt(np.diag(products)).clip(1e-150)
    return np.linalg.pinv(products / np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (right / scale) / scale


def _weighted(entries: str, weights: Mapping[str, float]) -> Column:
    """Sum of the entries of a row, each times the weight of its term."""
    known = F.create_map(*[x for t, w in weights.items() for x in (F.lit(t), F.lit(float(w)))])
    return F.aggregate(entries, F.lit(0.0), lambda total, e: total + e.value * F.coalesce(known[e.term], F.lit(0.0)))


def rating_drivers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Least-squares effects of popularity, start year and votes on the rating, over the fact rows.

    Each type and each genre has an effect of its own. Standard errors allow for fact rows of one
    title that err together. A row has few terms that aren't zero, so Spark sums the products of
    each pair of them; the driver solves for as many unknowns as there are terms. An effect is null
    if the other terms determine its term.
    """
    genres = tables["bridge_genre"].groupBy("key_title").agg(F.collect_set("key_genre").alias("genres"))
    titles = tables["dim_title"].select("key_title", "type", F.col("start_year").cast("double").alias("start_year"))
    facts = (
        tables["fact_track_title"].dropna(subset=["popularity", "average_voting", "number_of_votes"])
        .join(titles, "key_title").join(genres, "key_title", "left")
        .select(
            "key_title", "type", "genres", F.col("average_voting").alias("rating"), F.col("popularity").cast("double").alias("popularity"),
            "start_year", F.log("number_of_votes").alias("log_votes"),
        )
    )
    numbers = ["rating", *TERMS]
    *means, n, n_titles = facts.agg(*[F.avg(c) for c in numbers], F.count(F.lit(1)), F.count_distinct("key_title")).first()
    if not n:
        return facts.sparkSession.createDataFrame([(t, None, None, 0, 0) for t in TERMS], _RESULT)

    # Types add up to one in every row, so taking the means off changes no effect but keeps sums small.
    entry = lambda term, value: F.struct(term.alias("term"), value.alias("value"))
    single = [entry(F.lit(c), F.col(c) - m) for c, m in zip(numbers, means, strict=True)]
    of_type = entry(F.concat(F.lit("type "), F.coalesce("type", F.lit(""))), F.lit(1.0))
    of_genres = F.transform(F.coalesce("genres", F.array().cast("array<long>")), lambda g: entry(F.concat(F.lit("genre "), g), F.lit(1.0)))
    rows = facts.select("key_title", F.concat(F.array(*single, of_type), of_genres).alias("entries")).checkpoint()
    pairs = rows.select("entries", F.explode("entries").alias("a")).select("a", F.explode("entries").alias("b"))
    sums = pairs.groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b")).agg(F.sum(F.col("a.value") * F.col("b.value")).alias("s"))
    found = {(r.a, r.b): r.s for r in sums.collect()}  # as many as pairs of terms

    names = sorted({a for a, _ in found} - {"rating"})
    products = lambda left, right: np.array([[found.get((a, b), 0.0) for b in right] for a in left])
    effects = dict(zip(names, _solved(products(names, names), products(names, ["rating"])[:, 0]), strict=True))
    error = _weighted("entries", {"rating": 1.0, **{t: -w for t, w in effects.items()}})
    own = {}
    for term in TERMS:
        others = [t for t in names if t != term]
        by_others = _solved(products(others, others), products(others, [term])[:, 0])
        own[term] = _weighted("entries", {term: 1.0, **dict(zip(others, -by_others, strict=True))})
    left = rows.select("key_title", error.alias("e"), *[x.alias(t) for t, x in own.items()])
    by_title = left.groupBy("key_title").agg(
        *[F.sum(F.col("e") * F.col(t)).alias(f"{t}_e") for t in TERMS],
        *[F.sum(F.col(t) * F.col(t)).alias(f"{t}_x") for t in TERMS],
        *[F.max(F.abs(t)).alias(f"{t}_most") for t in TERMS],
    )
    totals = by_title.agg(
        *[F.sqrt(F.sum(F.col(f"{t}_e") * F.col(f"{t}_e"))).alias(f"{t}_e") for t in TERMS],
        *[F.sum(f"{t}_x").alias(f"{t}_x") for t in TERMS],
        *[F.max(f"{t}_most").alias(f"{t}_most") for t in TERMS],
    ).first()

    def result(term: str) -> tuple:
        if totals[f"{term}_most"] < 1e-6:
            return term, None, None, n, n_titles
        values = float(effects[term]), totals[f"{term}_e"] / totals[f"{term}_x"]
        return term, *(0.0 if abs(v) < 1e-9 else v for v in values), n, n_titles

    return rows.sparkSession.createDataFrame([result(t) for t in TERMS], _RESULT)
