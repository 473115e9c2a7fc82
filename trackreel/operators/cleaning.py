"""Cleaning jobs for the four raw deliveries.

Each job is written as "tag every raw row with the first rule that rejects
it", so the cleaned table and the quarantine of rejected rows come from one
definition of the rules.  Step order matters: titles, ratings and people keep
the first line of an id *before* validating it, so an invalid first line
hides a valid later one; tracks validate first and keep the most popular
listing last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import (
    clean_text,
    parse_int,
    parse_long,
    parse_number,
    split_tokens,
    strip_text,
)
from trackreel.operators.dedup import best_per_key, first_per_key

MUSIC_PROFESSIONS = ["soundtrack", "music_artist", "producer"]
KEPT_TITLE_TYPES = ["movie", "tvseries"]

TRACK_COLUMNS = [
    "track_name", "artist", "album", "release_date", "popularity",
    "spotify_url", "id", "duration_min", "src_line",
]
TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres", "src_line",
]
RATING_COLUMNS = ["tconst", "averageRating", "numVotes", "src_line"]
PEOPLE_COLUMNS = [
    "nconst", "primaryName", "birthYear", "deathYear",
    "primaryProfession", "knownForTitles", "src_line",
]

def _first_failure(*rules: tuple[Column, str]) -> Column:
    """Name of the first rule whose ``passes`` column is not true."""
    expr = None
    for passes, name in rules:
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


# -- tracks ---------------------------------------------------------------

def track_rule_failure() -> Column:
    required = (
        F.col("track_name").isNotNull()
        & F.col("artist").isNotNull()
        & F.col("release_date").isNotNull()
        & F.col("duration_min").isNotNull()
    )
    return _first_failure(
        (required, "missing_field"),
        (F.col("duration_min").between(1, 15), "duration_range"),
    )


def valid_tracks(raw: DataFrame) -> DataFrame:
    """Track lines that pass the row rules, with normalised text."""
    return (
        raw.where(track_rule_failure().isNull())
        .withColumns(
            {
                "track_name": clean_text("track_name"),
                "artist": clean_text("artist"),
                "album": F.coalesce(clean_text("album"), F.lit("Nan")),
            }
        )
        .select(*TRACK_COLUMNS)
    )


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Require name, artist, date and duration; keep durations 1-15; strip
    and title-case name, artist and album (a missing album becomes ``Nan``);
    keep the most popular listing per (track_name, artist), earliest line on
    ties."""
    valid = valid_tracks(raw)
    return best_per_key(valid, ["track_name", "artist"], by="popularity").select(*TRACK_COLUMNS)


def track_rejects(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    tagged = raw.select("src_line", F.col("id").alias("record_id"), track_rule_failure().alias("reason"))
    rule_rejects = tagged.where(F.col("reason").isNotNull())
    duplicates = (
        tagged.where(F.col("reason").isNull())
        .join(cleaned.select("src_line"), "src_line", "left_anti")
        .withColumn("reason", F.lit("duplicate"))
    )
    return _as_rejects(rule_rejects.unionByName(duplicates), "tracks")


# -- titles ---------------------------------------------------------------

def title_rule_failure() -> Column:
    kind = F.lower(strip_text("titleType"))
    return _first_failure(
        (kind.isin(KEPT_TITLE_TYPES), "title_type"),
        (parse_number("startYear") >= 1990, "start_year"),
    )


def clean_titles(raw: DataFrame) -> DataFrame:
    """First line per tconst; movies and series only; start year from 1990;
    titles and genres stripped and title-cased; numbers parsed."""
    first = first_per_key(raw.select(*TITLE_COLUMNS), ["tconst"])
    return (
        first.where(title_rule_failure().isNull())
        .select(
            "tconst",
            F.lower(strip_text("titleType")).alias("titleType"),
            clean_text("primaryTitle").alias("primaryTitle"),
            clean_text("originalTitle").alias("originalTitle"),
            "isAdult",
            parse_int("startYear").alias("startYear"),
            parse_int("endYear").alias("endYear"),
            parse_number("runtimeMinutes").alias("runtimeMinutes"),
            clean_text(F.coalesce(F.col("genres"), F.lit("Unknown"))).alias("genres"),
            "src_line",
        )
    )


def _keyed_rejects(raw: DataFrame, key: str, rule_failure: Column, source: str) -> DataFrame:
    """Rejects of a source that keeps the first line per key, then validates."""
    lines = raw.select(key, "src_line")
    first_lines = lines.groupBy(key).agg(F.min("src_line").alias("src_line"))
    duplicates = (
        lines.join(first_lines.select("src_line"), "src_line", "left_anti")
        .select("src_line", F.col(key).alias("record_id"), F.lit("duplicate").alias("reason"))
    )
    first = first_per_key(raw, [key])
    rule_rejects = first.select(
        "src_line", F.col(key).alias("record_id"), rule_failure.alias("reason")
    ).where(F.col("reason").isNotNull())
    return _as_rejects(duplicates.unionByName(rule_rejects), source)


def title_rejects(raw: DataFrame) -> DataFrame:
    return _keyed_rejects(raw, "tconst", title_rule_failure(), "titles")


# -- ratings --------------------------------------------------------------

def rating_rule_failure() -> Column:
    required = (
        F.col("tconst").isNotNull()
        & F.col("averageRating").isNotNull()
        & F.col("numVotes").isNotNull()
    )
    return _first_failure(
        (required, "missing_field"),
        (parse_number("averageRating").between(0, 10), "rating_range"),
        (parse_number("numVotes") >= 10, "min_votes"),
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """First line per tconst; all fields present; rating 0-10; at least ten
    votes.  Ratings of ids absent from the titles are kept."""
    first = first_per_key(raw.select(*RATING_COLUMNS), ["tconst"])
    return first.where(rating_rule_failure().isNull()).select(
        "tconst",
        parse_number("averageRating").alias("averageRating"),
        parse_long("numVotes").alias("numVotes"),
        "src_line",
    )


def rating_rejects(raw: DataFrame) -> DataFrame:
    return _keyed_rejects(raw, "tconst", rating_rule_failure(), "ratings")


# -- people ---------------------------------------------------------------

def has_music_profession(col: str = "primaryProfession") -> Column:
    """A comma token, stripped and lower-cased, names a music profession."""
    tokens = F.transform(split_tokens(col), lambda t: F.lower(strip_text(t)))
    return F.arrays_overlap(tokens, F.array(*[F.lit(p) for p in MUSIC_PROFESSIONS]))


def people_rule_failure() -> Column:
    birth, death = parse_number("birthYear"), parse_number("deathYear")
    return _first_failure(
        (has_music_profession(), "profession"),
        (~(birth.isNull() & death.isNotNull()), "death_without_birth"),
        (birth.isNull() | (birth > 1940), "born_before_1941"),
    )


def clean_people(raw: DataFrame) -> DataFrame:
    """First line per nconst; music professions only; no death year without a
    birth year; born after 1940 or unknown; names stripped and title-cased;
    known-for lists without spaces."""
    first = first_per_key(raw.select(*PEOPLE_COLUMNS), ["nconst"])
    return first.where(people_rule_failure().isNull()).select(
        "nconst",
        clean_text("primaryName").alias("primaryName"),
        parse_int("birthYear").alias("birthYear"),
        parse_int("deathYear").alias("deathYear"),
        "primaryProfession",
        F.replace(F.coalesce(F.col("knownForTitles"), F.lit("")), F.lit(" "), F.lit("")).alias(
            "knownForTitles"
        ),
        "src_line",
    )


def people_rejects(raw: DataFrame) -> DataFrame:
    return _keyed_rejects(raw, "nconst", people_rule_failure(), "people")


def _as_rejects(df: DataFrame, source: str) -> DataFrame:
    """One row per rejected line: copies of a line share its src_line."""
    return (
        df.select(F.lit(source).alias("source"), "src_line", "record_id", "reason")
        .dropDuplicates(["source", "src_line"])
    )
