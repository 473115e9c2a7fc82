"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic. The tokens of each cell get a
weight, and the weights are raked in turn to the target share of every source, language and
topic until all hold. A document is then drawn with its cell's weight as probability.
Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackreel.llm.texts import stored

#: Topics by the first pattern that a text holds; all other texts are prose. Patterns start at
#: their rare characters and look back from there, which reads a text several times faster.
TOPICS = {
    "legal": r"(?i)\b(licen[sc]ed? (under|by|to)|all rights reserved|copyright|terms of (use|service))",
    "tabular": r"\|[^|\n]*\|[^|\n]*\|",
    "technical": r"https?://|\(\)(?<=\w\(\))|=(?<=[A-Za-z_]\s?=)\s?[\"'0-9]|\{[^}\n]*\}",
    "contact": r"@(?<=[\w.+-]@)[\w-]+\.\w|\d[\d ().-]{8,}\d",
}

MARGINS = ("source", "lang", "topic")

#: Target shares are the natural ones to this power, made to sum to one: 1 keeps them, 0 makes all equal.
TEMPER = 0.7

#: Share of all tokens that a sample should hold, rounds of raking, and the deviation that ends them.
KEEP, ROUNDS, CLOSE = 0.7, 10, 0.005


def with_topic(docs: DataFrame, text: str = "text", topics: dict[str, str] = TOPICS) -> DataFrame:
    """``docs`` with ``topic``, by the first pattern of ``topics`` in the whole text; an old one is replaced."""
    cases = reduce(lambda c, t: c.when(F.col(text).rlike(t[1]), t[0]), topics.items(), F.when(F.lit(False), ""))
    return docs.withColumn("topic", cases.otherwise("prose"))


def with_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the words of the whole text; null and empty texts have none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    return docs.withColumn("n_tokens", F.size(words).cast("long"))


def add_tempered_targets(cells: DataFrame, margin: str, temper: float = TEMPER) -> DataFrame:
    """``cells`` with the target share of their value of ``margin``: its natural share to the power ``temper``."""
    by_value = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temper)).alias("share"))
    total = by_value.agg(F.sum("share")).first()[0] or 1.0
    own = F.sum("tokens").over(Window.partitionBy(margin)).cast("double")
    return cells.withColumn(f"target_{margin}", F.pow(own, F.lit(temper)) / total)


def rake(
    cells: DataFrame, margins: tuple[str, ...] = MARGINS, keep: float = KEEP, rounds: int = ROUNDS, close: float = CLOSE
) -> DataFrame:
    """``cells`` with ``probability``, calibrated so that expected tokens meet every target share.

    ``cells`` has ``tokens`` and for each margin its value and the value's ``target_`` share. A
    weight can't pass one, so a value whose target is larger than all its tokens keeps all of
    them, and the sample is that much smaller. Null is a value of its own. Cells are sums over
    all documents, so one value holds few rows however many documents it has.
    """
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    raked = cells.withColumn("probability", F.lit(float(keep)))
    for _ in range(rounds):
        for margin in margins:
            expected = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(margin))
            factor = F.when(expected > 0, F.col(f"target_{margin}") * budget / expected).otherwise(1.0)
            raked = raked.withColumn("probability", F.least(F.lit(1.0), F.col("probability") * factor))
        raked = raked.checkpoint()
        moved = deviation(raked, margins[0], budget)
        if moved is None or moved < close:
            break
    return raked


def deviation(raked: DataFrame, margin: str, budget: float) -> float | None:
    """Largest gap between an expected and a target share of ``margin``, which was raked first, so is furthest off.

    A value whose cells all have weight one can't grow and doesn't count.
    """
    by_value = raked.groupBy(margin).agg(
        (F.first(f"target_{margin}") * budget - F.sum(F.col("tokens") * F.col("probability"))).alias("short"),
        F.min("probability").alias("least"),
    )
    gap = F.when(F.expr("short > 0 and least >= 1"), 0.0).otherwise(F.abs("short") / max(budget, 1.0))
    return by_value.agg(F.max(gap)).first()[0]


def marked(docs: DataFrame, text: str = "text", seed: int = 17, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens`` and ``drawn``, a hash of key and text from which ``with_lots`` draws."""
    return with_tokens(with_topic(docs, text), text).withColumn("drawn", F.xxhash64(key, text, F.lit(seed)))


def with_lots(docs: DataFrame) -> DataFrame:
    """Marked ``docs`` with ``lot`` for ``drawn``, a number from 0 to 1 by which a document is drawn.

    Copies of a text under other keys have lots of their own, and rows that repeat key and text
    are numbered, so each is drawn independently. The same seed draws the same documents
    however the table is dealt out.
    """
    number = F.row_number().over(Window.partitionBy("drawn").orderBy("source", "lang"))
    lot = F.xxhash64("drawn", number).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return docs.withColumn("lot", lot).drop("drawn")


def sampled(docs: DataFrame, keep: float = KEEP, temper: float = TEMPER) -> DataFrame:
    """Marked ``docs`` with the calibrated ``probability`` of each and whether it is ``sampled``."""
    cells = docs.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    raked = rake(reduce(lambda c, m: add_tempered_targets(c, m, temper), MARGINS, cells), keep=keep)
    weights = raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), "probability")
    same = reduce(Column.__and__, (docs[m].eqNullSafe(weights[f"_{m}"]) for m in MARGINS))
    joined = docs.drop("probability", "sampled").join(weights, same, "left").drop(*(f"_{m}" for m in MARGINS))
    return joined.withColumn("sampled", F.col("lot") < F.col("probability")).drop("lot")


def mix(docs: DataFrame, text: str = "text", keep: float = KEEP, temper: float = TEMPER, seed: int = 17) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``; old columns of these names are replaced.

    Null sources, languages and topics count as values of their own. Documents without tokens
    are drawn like the others of their cell. The marked documents are written once, as their
    topics take longer to find than to read.
    """
    return sampled(with_lots(stored(marked(docs.drop("probability", "sampled"), text, seed))), keep, temper)


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its cell, tokens, calibrated probability, and whether the mixture holds it."""
    return sampled(with_lots(stored(marked(docs.select("doc_id", "text", "source", "lang")).drop("text"))))
