"""Toxicity of texts by class-conditional Kneser-Ney character models.

Two models, of toxic and of ordinary text, predict each character of a word from the five
before it. Both back off to the same continuation counts, so an expression that is rare in
either class is judged by what the classes share. A text's evidence is the difference of the
two log-likelihoods per word, less what chance makes of ordinary words; a logistic curve turns
it into a probability.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import bounded_sample, fold, with_text_results

#: Length of the character sequences, and what Kneser-Ney takes off each count.
ORDER, DISCOUNT = 6, 0.75

#: Log-likelihood ratio up to which a word says nothing: ordinary words differ as much by chance.
CHANCE = 3.0

#: Labelled rows of each class that the models learn from; twice as many at most.
SAMPLE_ROWS = 1_500

#: Words whose evidence a task remembers before it starts anew.
REMEMBERED = 1_000_000


@dataclass
class ClassModels:
    """Log-likelihood ratios of toxic to ordinary text.

    ``known`` holds those of sequences seen in either class, ``backoff`` those of any other
    character after a known history. After an unknown history both models agree. ``slope``
    and ``offset`` turn the mean ratio of a text's words into log odds.
    """

    known: dict[str, float]
    backoff: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def word(self, word: str) -> float:
        padded = "\n" * (ORDER - 1) + word + "\n"
        known, backoff = self.known.get, self.backoff.get
        total = 0.0
        for i in range(len(word) + 1):
            ratio = known(padded[i : i + ORDER])
            total += backoff(padded[i : i + ORDER - 1], 0.0) if ratio is None else ratio
        return total

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def shared_backoff(sequences: set[str]) -> dict[str, float]:
    """Probability of each sequence's last character given the rest, by continuation counts of both classes.

    ``sequences`` have ORDER characters. A shorter sequence counts the different characters
    that stand before it; each order backs off to the next shorter one.
    """
    longer, levels = sequences, []
    for _ in range(ORDER - 1):
        counts = Counter(s[1:] for s in longer)
        levels.append(counts)
        longer = counts.keys()
    below: dict[str, float] = defaultdict(lambda: 1 / (len(levels[-1]) + 1))
    for counts in reversed(levels):
        total, kinds = Counter(), Counter()
        for s, n in counts.items():
            total[s[:-1]] += n
            kinds[s[:-1]] += 1
        below = {
            s: (max(n - DISCOUNT, 0) + DISCOUNT * kinds[s[:-1]] * below[s[1:]]) / total[s[:-1]]
            for s, n in counts.items()
        }
    return below


def class_models(toxic: dict[str, int], ordinary: dict[str, int]) -> ClassModels:
    """The models from how often each sequence of ORDER characters stands in texts of each class."""
    sequences = toxic.keys() | ordinary.keys()
    shared = shared_backoff(sequences)
    histories = []
    for counts in (toxic, ordinary):
        total, kinds = Counter(), Counter()
        for s, n in counts.items():
            total[s[:-1]] += n
            kinds[s[:-1]] += 1
        histories.append((counts, total, kinds))

    def log_backoff(side: int, history: str) -> float:
        _, total, kinds = histories[side]
        return math.log(DISCOUNT * kinds[history] / total[history]) if history in total else 0.0

    def log_probability(side: int, s: str) -> float:
        counts, total, kinds = histories[side]
        if (history := s[:-1]) not in total:
            return math.log(shared[s[1:]])
        seen = max(counts.get(s, 0) - DISCOUNT, 0)
        return math.log((seen + DISCOUNT * kinds[history] * shared[s[1:]]) / total[history])

    return ClassModels(
        {s: log_probability(0, s) - log_probability(1, s) for s in sequences},
        {h: log_backoff(0, h) - log_backoff(1, h) for h in {s[:-1] for s in sequences}},
    )


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on the slope."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weights, penalty = np.array([1.0, -2.0]), np.diag([0.01, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - penalty @ weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, slope)
    return float(weights[0]), float(weights[1])


def add_evidence(docs: DataFrame, models: ClassModels, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``, the mean log-likelihood ratio of a text's words, and ``score``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    class Words(dict):
        def __missing__(self, word: str) -> float:
            self[word] = ratio = max(0.0, shared.value.word(word) - CHANCE)
            return ratio

    def start():
        known, model = Words(), shared.value

        def score(texts: list[str]):
            if len(known) > REMEMBERED:
                known.clear()
            words = [x.lower().split() for x in texts]
            evidence = [sum(map(known.__getitem__, w)) / max(1, len(w)) for w in words]
            return evidence, [model.probability(x) for x in evidence]

        return score

    return with_text_results(docs, "evidence double, score double", start, text)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ClassModels:
    """Models from labelled documents whose id is not held out.

    About ``sample_rows`` rows of each class, chosen by hash, are enough; the bound makes the
    labels small enough to send to every task, and the models small enough for the driver. A
    quarter of them fits the curve, the others the models. Rows without a label or id are
    left out.
    """
    own = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    own = own.withColumn("part", fold("doc_id", 5)).where("toxic is not null and part != 0")
    classes = [own.where(F.col("toxic") == side) for side in (1, 0)]
    chosen = reduce(DataFrame.unionAll, (bounded_sample(c, "doc_id", sample_rows) for c in classes))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = (
        labelled.where("part != 1")
        .select("toxic", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .where("word != ''")
        .groupBy("toxic", "word")
        .count()
        .withColumn("padded", F.concat(F.lit("\n" * (ORDER - 1)), "word", F.lit("\n")))
        .select(
            "toxic",
            "count",
            F.explode(F.expr(f"transform(sequence(1, char_length(word) + 1), i -> substring(padded, i, {ORDER}))")).alias(
                "sequence"
            ),
        )
        .groupBy("toxic", "sequence")
        .agg(F.sum("count").alias("n"))
    ).toPandas()
    sides = [counted[counted.toxic == side] for side in (1, 0)]
    models = class_models(*(dict(zip(s.sequence, s.n.tolist(), strict=True)) for s in sides))
    fitted = add_evidence(labelled.where("part = 1"), models).select("evidence", "toxic").toPandas()
    if fitted.toxic.nunique() == 2:
        models.slope, models.offset = fit_curve(fitted.evidence.to_numpy(), fitted.toxic.to_numpy())
        # The sample holds more toxic texts than the labels do; the odds go back to the labels'.
        share, drawn = own.agg(F.avg("toxic")).first()[0], fitted.toxic.mean()
        models.offset += math.log(share / (1 - share)) - math.log(drawn / (1 - drawn))
    return models


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its score and the predicted label.

    Null and empty texts have no evidence and get the score of the curve's offset. Repeated
    texts get equal scores; a null id counts as held out.
    """
    scored = add_evidence(docs.select("doc_id", "text"), learn(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
