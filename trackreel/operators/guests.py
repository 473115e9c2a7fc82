"""Candidates that the linkage by a track's artist misses: guests, shared credits, other scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.functions.names import name_key, performers
from trackreel.operators.linkage import CANDIDATE_COLUMNS, CANDIDATE_KEY


def guest_candidates(tracks: DataFrame, credit_rows: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a track and a credit whose person is one of the track's performers, without ``known`` pairs.

    ``known`` holds the pairs that agree in the whole artist already. Names agree if their letters
    and digits do, whatever the accents and case; names without any agree with none.
    """
    named = tracks.withColumnRenamed("src_line", "track_line").withColumn(
        "_performer", F.explode(performers("artist", "track_name"))
    )
    named = named.withColumn("artist_key", name_key("_performer")).where("artist_key != ''").drop("_performer")
    named = named.dropDuplicates(["track_line", "artist_key"])
    # Each person's name is decomposed once, not for each title that they are known for.
    people = credit_rows.select("primaryName").distinct().withColumn("_key", name_key("primaryName")).where("_key != ''")
    credited = credit_rows.join(people, "primaryName")
    pairs = named.join(credited, F.col("artist_key") == F.col("_key")).select(*CANDIDATE_COLUMNS)
    return pairs.join(known.select(*CANDIDATE_KEY), CANDIDATE_KEY, "left_anti").select(*CANDIDATE_COLUMNS)
