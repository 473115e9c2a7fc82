"""Track-title pairs that people checked by hand, as a measure of the linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import strip_text

PAIR = ["track_line", "tconst"]


def counting_checks(checked: DataFrame) -> DataFrame:
    """Checks that say yes or no in any case and padding, with ``belongs``; blank and unsure ones go."""
    verdict = F.lower(strip_text("verdict"))
    return checked.where(verdict.isin("yes", "no")).withColumn("belongs", verdict == "yes")


def match_quality(checked: DataFrame, tracks: DataFrame, inclusion: DataFrame, fuzzy_only: DataFrame) -> DataFrame:
    """How many checked pairs of each kind of match are right, and which share of all true pairs they are.

    The last check of a pair that says yes or no counts. Pairs of lines that aren't in the cleaned
    ``tracks`` are left out. The band ``none`` holds pairs that the linkage doesn't match.
    """
    judged = counting_checks(checked).groupBy(*PAIR).agg(F.max_by("belongs", "check_id").alias("belongs"))
    judged = judged.join(tracks.select(F.col("src_line").alias("track_line")), "track_line", "left_semi")
    contained = inclusion.select(*PAIR).distinct().withColumn("_contained", F.lit("inclusion"))
    similar = fuzzy_only.groupBy(*PAIR).agg(F.max_by("confidence", "fuzzy_score").alias("_confidence"))
    banded = judged.join(contained, PAIR, "left").join(similar, PAIR, "left")
    band = F.coalesce("_contained", "_confidence", F.lit("none")).alias("band")
    bands = banded.groupBy(band).agg(F.count(F.lit(1)).alias("judged"), F.count_if("belongs").alias("correct"))
    # Five bands at most, so one row holds them all.
    together = bands.agg(F.collect_list(F.struct("band", "judged", "correct")).alias("_bands"))
    true_pairs = F.aggregate("_bands", F.lit(0).cast("long"), lambda total, b: total + b.correct)
    return together.select(true_pairs.alias("_true"), F.inline("_bands")).select(
        "band", "judged", "correct",
        (F.col("correct") / F.col("judged")).alias("precision"),
        F.try_divide("correct", "_true").alias("found_share"),
    )
