"""How probable it is that a candidate track belongs to a title, learned from pairs checked by hand."""

from __future__ import annotations

from pyspark.ml import Pipeline as Steps
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import match_key, release_year
from trackreel.operators.linkage import SCORE_COLUMNS, score_candidates
from trackreel.operators.verdicts import PAIR, counting_checks

#: Weight of the penalty that keeps coefficients small where few pairs were checked.
PENALTY = 0.003


def _share_of_words(text: str, title: str) -> Column:
    """Share of the title's words that the text holds too."""
    words = F.array_distinct(F.split(match_key(title), " +"))
    return F.size(F.array_intersect(words, F.split(match_key(text), " +"))) / F.size(words)


def _features() -> dict[str, Column]:
    """What is known of a pair, each a number around zero to a few units; missing values are zero."""
    gap = F.col("startYear") - release_year("release_date")
    known_gap = F.coalesce(gap, F.lit(0))
    name, album = F.lower("track_name"), F.lower("album")
    title, original = F.lower("primaryTitle"), F.lower(F.coalesce("originalTitle", "primaryTitle"))
    features = {c: F.col(c) / 100 for c in SCORE_COLUMNS}
    features |= {
        "title_in_name": F.contains(name, title) | F.contains(name, original),
        "title_in_album": F.contains(album, title) | F.contains(album, original),
        "album_words": _share_of_words("album", "primaryTitle"),
        "soundtrack": F.contains(album, F.lit("soundtrack")),
        "title_length": F.log1p(F.length("primaryTitle")),
        "released_in_time": gap >= 0,
        "released_same_year": gap == 0,
        "years_before": F.log1p(F.greatest(known_gap, F.lit(0))),
        "years_after": F.log1p(F.greatest(-known_gap, F.lit(0))),
        "popularity": F.col("popularity") / 100,
        "votes": F.log10(F.col("numVotes") + 1.0),
        "rating": F.col("averageRating") / 10,
        "same_name": F.col("_same_name"),
        "people": F.log1p("_people"),
    }
    return {n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in features.items()}


def pair_features(candidates: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """One row for each distinct track line and title of ``candidates``, with a column for each feature.

    A pair that several people or list positions make counts once; how many people make it is a
    feature. ``scores`` may hold similarity scores that are known already.
    """
    texts = [
        "track_name", "album", "release_date", "popularity", "primaryTitle", "originalTitle", "startYear",
        "averageRating", "numVotes",
    ]
    pairs = candidates.groupBy(*PAIR).agg(
        *[F.max(c).alias(c) for c in texts],  # the same in all rows of a pair
        F.max(F.col("artist") == F.col("primaryName")).alias("_same_name"),
        F.count_distinct("nconst").alias("_people"),
    )
    return score_candidates(pairs, scores).select(*PAIR, *[c.alias(n) for n, c in _features().items()])


def match_probability(features: DataFrame, checked: DataFrame) -> DataFrame:
    """``probability``, between 0 and 1, for every pair of ``features``.

    A logistic regression learns from the yes and no verdicts of all rounds of checking but the
    last, which is left for measuring. Its probabilities are calibrated, as their mean over the
    learned pairs is the share of true ones; they are rounded, so that the order in which tasks
    end doesn't show. A pair checked
    twice counts twice. If the learned checks don't say both yes and no, every pair gets the
    share of yes, with one check of each kind added.
    """
    last = checked.agg(F.max("round")).first()[0]
    learned = counting_checks(checked).where(F.col("round") < F.lit(last)).select(*PAIR, "belongs")
    known = features.join(learned, PAIR).withColumn("label", F.col("belongs").cast("double"))
    n, true = known.agg(F.count(F.lit(1)), F.count_if("belongs")).first()
    if not 0 < true < n:
        return features.select(*PAIR, F.lit((true + 1) / (n + 2)).alias("probability"))
    names = [c for c in features.columns if c not in PAIR]
    steps = Steps(stages=[
        VectorAssembler(inputCols=names, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=PENALTY, probabilityCol="_both"),
    ])
    judged = steps.fit(known.select(*names, "label").orderBy(*names, "label")).transform(features)
    return judged.select(*PAIR, F.round(vector_to_array("_both")[1], 6).alias("probability"))
