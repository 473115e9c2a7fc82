"""Profiles of the raw deliveries and diagnostics of the linkage.

These jobs explain what the cleaning and matching did: which lines were
rejected and why, which ids repeat, how names normalise, which blocking
keys are hot and which artists never pair with a credit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import (
    PLAIN_NUMBER,
    clean_text,
    match_key,
    release_day,
    release_precision,
)
from trackreel.operators import cleaning

NUMERIC_TEXT_COLUMNS = {
    "titles": ["startYear", "endYear", "runtimeMinutes"],
    "ratings": ["averageRating", "numVotes"],
    "people": ["birthYear", "deathYear"],
}


def _bad_value(table: str, col: str) -> Column | None:
    c = F.col(col)
    if col in NUMERIC_TEXT_COLUMNS.get(table, []):
        return ~c.rlike(PLAIN_NUMBER)
    if table == "titles" and col == "isAdult":
        return ~c.isin("0", "1")
    if table == "tracks" and col == "release_date":
        return release_precision(c).isNull()
    return None


def raw_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and unparseable values of every column.

    Each column is counted by value on its own, so a scan reads one column and combines equal
    values before they are shuffled; whether a value parses is tested once for each value.
    """
    frames = [
        _values(table, column, _bad_value(name, column)).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count",
            (F.col("row_count") - F.col("non_null")).alias("null_count"),
            F.col("distinct_values").alias("distinct_count"), "bad_count",
        )
        for name, table in raw.items()
        for column in table.columns
    ]
    return reduce(DataFrame.unionByName, frames)


_RULES = {
    "titles": ("tconst", cleaning.title_rule_failure),
    "ratings": ("tconst", cleaning.rating_rule_failure),
    "people": ("nconst", cleaning.people_rule_failure),
}


def raw_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Ids on more than one line; whether the first line fails the source's
    rules while a later line, judged alone, would pass."""
    frames = []
    for source, (key, rules) in _RULES.items():
        lines = raw[source].select(
            F.col(key).alias("record_id"), "src_line", rules().isNull().alias("_passes")
        ).distinct()
        per_id = lines.groupBy("record_id").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("src_line").alias("first_line"),
            F.min_by("_passes", "src_line").alias("_first_passes"),
            F.count_if("_passes").alias("_passing"),
        )
        frames.append(
            per_id.where(F.col("line_count") > 1).select(
                F.lit(source).alias("source"),
                "record_id",
                "line_count",
                "first_line",
                (~F.col("_first_passes")).alias("first_rejected"),
                ((F.col("_passing") - F.col("_first_passes").cast("long")) > 0).alias("later_would_pass"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def artist_name_forms(tracks: DataFrame, people: DataFrame) -> DataFrame:
    """Each distinct raw artist or person name, its cleaned form and key."""
    def forms(df: DataFrame, col: str, source: str) -> DataFrame:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_name")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        return counts.select(
            F.lit(source).alias("source"), "raw_name", clean_text("raw_name").alias("cleaned"), "occurrences"
        ).withColumn("match_key", match_key("cleaned"))

    both = forms(tracks, "artist", "tracks").unionByName(forms(people, "primaryName", "people"))
    return both.select("source", "raw_name", "cleaned", "match_key", "occurrences")


def track_release_dates(tracks: DataFrame) -> DataFrame:
    """Every raw release date parsed into a date, a year and a precision."""
    lines = tracks.where(F.col("release_date").isNotNull()).select("src_line", "release_date").distinct()
    return lines.select(
        "src_line",
        "release_date",
        release_precision("release_date").alias("precision"),
        release_day("release_date").alias("release_day"),
        F.year(release_day("release_date")).alias("release_year"),
    )


def confidence_band_counts(fuzzy_only: DataFrame) -> DataFrame:
    return fuzzy_only.groupBy("confidence").agg(
        F.count(F.lit(1)).alias("match_rows"),
        F.count_distinct("track_line").alias("distinct_tracks"),
        F.count_distinct("tconst").alias("distinct_titles"),
        F.min("fuzzy_score").alias("min_score"),
        F.max("fuzzy_score").alias("max_score"),
    )


def fuzzy_score_histogram(links: DataFrame) -> DataFrame:
    band = (F.lit(50) + F.floor((F.col("fuzzy_score") - 50) / 5) * 5).cast("int")
    return links.groupBy(band.alias("band_low")).agg(F.count(F.lit(1)).alias("matches"))


def blocking_key_skew(tracks: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """Candidate pairs each artist matching key would produce."""
    t = tracks.groupBy(match_key("artist").alias("artist_key")).agg(F.count(F.lit(1)).alias("track_rows"))
    c = credit_rows.groupBy(match_key("primaryName").alias("artist_key")).agg(F.count(F.lit(1)).alias("credit_rows"))
    both = t.join(c, "artist_key")
    return both.select(
        "artist_key", "track_rows", "credit_rows",
        (F.col("track_rows") * F.col("credit_rows")).alias("pair_count"),
        (F.col("artist_key") != "").alias("joined"),
    )


def namesake_people(people: DataFrame) -> DataFrame:
    """Cleaned names borne by two or more people."""
    return (
        people.where(F.col("primaryName").isNotNull())
        .groupBy("primaryName")
        .agg(
            F.count_distinct("nconst").alias("people"),
            F.min("birthYear").alias("min_birth_year"),
            F.max("birthYear").alias("max_birth_year"),
            F.count_if(F.col("birthYear").isNull()).alias("unknown_birth"),
        )
        .where(F.col("people") >= 2)
    )


def normalization_only_artists(candidates: DataFrame, artists: DataFrame) -> DataFrame:
    """Name pairs that pair only through the matching key, and whether the
    person name reached the artist dimension."""
    pairs = candidates.where(F.col("artist") != F.col("primaryName")).groupBy("artist", "primaryName").agg(
        F.count(F.lit(1)).alias("candidate_rows")
    )
    names = artists.select(F.col("artist_name").alias("primaryName"), F.lit(True).alias("_in")).distinct()
    return pairs.join(names, "primaryName", "left").select(
        "artist", "primaryName", "candidate_rows", F.coalesce(F.col("_in"), F.lit(False)).alias("in_dim_artist")
    )


def unmatched_track_artists(tracks: DataFrame, people: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cleaned track artists without any candidate, with the reason."""
    artists = tracks.groupBy("artist").agg(F.count(F.lit(1)).alias("track_rows"))
    unmatched = artists.join(candidates.select("artist").distinct(), "artist", "left_anti").withColumn(
        "_key", match_key("artist")
    )
    person_keys = (
        people.where(F.col("primaryName").isNotNull())
        .select(match_key("primaryName").alias("_key"))
        .distinct()
        .withColumn("_person", F.lit(True))
    )
    joined = unmatched.join(person_keys, "_key", "left")
    reason = (
        F.when(F.col("_key") == "", "empty_key")
        .when(F.col("_person").isNull(), "no_person")
        .otherwise("no_rated_title")
    )
    return joined.select("artist", "track_rows", reason.alias("reason"))


def title_match_coverage(rated: DataFrame, links: DataFrame) -> DataFrame:
    """Per title type and start-year decade, how many rated titles exist and
    how many of them any track links to, with the linked share.

    Shows where the linkage misses catalogue titles.  Linked ids are made
    distinct with a map-side combine before the join, so a title matched by
    many tracks weighs once.
    """
    linked = links.select("tconst").distinct().withColumn("_linked", F.lit(True))
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    titles = rated.select("tconst", F.col("titleType").alias("title_type"), decade.alias("decade"))
    joined = titles.join(linked, "tconst", "left")
    agg = joined.groupBy("title_type", "decade").agg(
        F.count_distinct("tconst").alias("rated_titles"),
        F.count_distinct(F.when(F.col("_linked"), F.col("tconst"))).alias("linked_titles"),
    )
    share = F.try_divide(F.col("linked_titles").cast("double"), F.col("rated_titles").cast("double"))
    return agg.withColumn("linked_share", F.round(share, 4))


def _values(table: DataFrame, column: str, bad: Column | None = None) -> DataFrame:
    """Rows, non-null rows, distinct non-null values and rows with ``bad`` values of a column."""
    by_value = table.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    there = F.col(column).isNotNull()
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    return by_value.agg(
        rows(F.lit(True)).alias("row_count"),
        rows(there).alias("non_null"),
        F.count_if(there).alias("distinct_values"),
        rows(F.lit(False) if bad is None else there & bad).alias("bad_count"),
    )


def column_catalogue(views: dict[str, DataFrame]) -> DataFrame:
    """Place, type and fill of every column of every view."""
    frames = [
        _values(table, column).select(
            F.lit(view).alias("view_name"), F.lit(column).alias("column_name"), F.lit(at).alias("position"),
            F.lit(kind).alias("data_type"), "row_count", "non_null", "distinct_values",
        )
        for view, table in views.items()
        for at, (column, kind) in enumerate(table.dtypes, 1)
    ]
    return reduce(DataFrame.unionByName, frames)
