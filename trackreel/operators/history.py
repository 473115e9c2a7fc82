"""History of the cleaned tracks: which listing stood for each song, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackreel.operators.cleaning import valid_tracks

SONG = ["track_name", "artist"]


def track_listing_history(raw_tracks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row for each period in which one listing stands for a song (track name and artist).

    A listing arrives with its earliest arrival; one that never arrived is left out. At any
    moment the most popular listing so far stands, the earliest line on ties, as in the cleaned
    tracks. Listings that arrive together are compared before any of them stands. A replaced
    listing never returns, since its successor beats it for good.

    Listings are first reduced to the best of each song and time, so a song that is listed very
    often leaves no more rows than there are arrival times.
    """
    first = arrivals.groupBy("src_line").agg(F.min("arrived_at").alias("valid_from"))
    better = F.struct(
        F.col("popularity").isNotNull().alias("known"),
        F.coalesce("popularity", F.lit(0)).alias("popularity_or_0"),
        (-F.col("src_line")).alias("earlier"),
        F.struct("src_line", "id", "popularity").alias("listing"),
    )
    arrived = valid_tracks(raw_tracks).join(first, "src_line")
    at_once = arrived.groupBy(*SONG, "valid_from").agg(F.max(better).alias("best"))
    in_time = Window.partitionBy(*SONG).orderBy("valid_from")
    standing = at_once.withColumn("best", F.max("best").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    changes = standing.withColumn("before", F.lag("best").over(in_time)).where(
        F.col("before").isNull() | (F.col("before.earlier") != F.col("best.earlier"))
    )
    return changes.select(
        *SONG,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "best.listing.*",
    )


def standing_days(history: DataFrame) -> DataFrame:
    """Listings that stood at the end of a day, with the first such day and the day that they are gone."""
    days = history.select("src_line", F.to_date("valid_from").alias("since"), F.to_date("valid_to").alias("until"))
    return days.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def match_change_log(standing: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches that appeared or vanished on each day.

    ``standing`` tells from when to when each listing stood, ``matches`` what each listing matches,
    keyed by ``track_line``. As a listing's matches depend on no other listing, nothing is matched
    again for each day: a match is there while any of its listings stands, which a running count of
    their comings and goings shows.
    """
    columns = [c for c in matches.columns if c != "track_line"]
    spans = matches.join(standing.withColumnRenamed("src_line", "track_line"), "track_line")
    moves = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("by")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("by")))
    by_day = spans.select(*columns, F.inline(moves)).where("day is not null").groupBy(*columns, "day").agg(F.sum("by").alias("by"))
    so_far = Window.partitionBy(*columns).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = by_day.withColumn("now", F.sum("by").over(so_far)).withColumn("before", F.col("now") - F.col("by"))
    change = F.when((F.col("before") == 0) & (F.col("now") > 0), "added").when((F.col("before") > 0) & (F.col("now") == 0), "removed")
    return counted.select("day", change.alias("change"), *columns).where("change is not null")
