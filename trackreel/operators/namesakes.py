"""Which of several people with the same name performs a track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import match_key


def resolve_namesakes(
    tracks: DataFrame, people: DataFrame, candidates: DataFrame, inclusion: DataFrame, features: DataFrame
) -> DataFrame:
    """The likeliest performer of each track whose artist's name at least two people bear.

    If the track's name or album contains a title of exactly one of them, it is that one.
    Otherwise each is judged by the title that fits the track best: how similar its words are to
    the track's name and album, and whether the track is older than the title. Ties go to the one
    with the most votes for such a title, then to the smallest id. ``features`` describes the pairs
    of tracks and titles among ``candidates``.
    """
    named = people.select("nconst", match_key("primaryName").alias("_key")).where("_key != ''")
    shared = named.groupBy("_key").agg(F.count(F.lit(1)).cast("int").alias("namesakes"), F.min("nconst").alias("_first"))
    keyed = tracks.select(F.col("src_line").alias("track_line"), match_key("artist").alias("_key"))
    asked = keyed.join(shared.where("namesakes > 1"), "_key").drop("_key")

    contained = inclusion.groupBy("track_line").agg(F.min("nconst").alias("_only"), F.max("nconst").alias("_last"))
    contained = contained.where("_only = _last").drop("_last")
    fit = (
        F.greatest("partial_primary", "partial_original") + F.greatest("token_set_primary", "token_set_original")
        + F.greatest("title_in_name", "title_in_album") + F.col("album_words") + F.col("released_in_time")
    )
    pairs = candidates.select("track_line", "tconst", "nconst").distinct()
    judged = pairs.join(features.withColumn("_fit", F.round(fit, 9)), ["track_line", "tconst"])
    best = judged.groupBy("track_line").agg(F.min_by("nconst", F.struct(-F.col("_fit"), -F.col("votes"), "nconst")).alias("_best"))
    found = asked.join(contained, "track_line", "left").join(best, "track_line", "left")
    return found.select("track_line", "namesakes", F.coalesce("_only", "_best", "_first").alias("nconst"))
