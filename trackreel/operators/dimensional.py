"""Star-schema builders: five dimensions, two bridges and the fact table.

The dimensions and bridges rest on the exact join; only the fact reads the
matches.  Every "first" rule uses the exact-join order (popularity
descending with nulls last, then track, person and list position) through
``min`` of an order struct, which is an aggregation with map-side combine.
That order puts the track first, so the rules find the same rows in the exact
join of each artist's first track alone (``linkage.first_tracks``), which has
one row for each credit; ``exact`` may be either.
Surrogate keys are dense 1..n in a declared order (see ``keys.dense_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.functions.text import clean_text, release_day, split_tokens, to_flag
from trackreel.operators.keys import dense_key
from trackreel.operators.linkage import LINK_COLUMNS, exact_join_rank

def dim_artist(exact: DataFrame) -> DataFrame:
    """One row per exact-joined person name with its youngest bearer's years.

    Per name, the (birth, death) combination with the greatest known birth
    year wins; ties, or no known birth year, go to the combination seen
    first in exact-join order.  Keys follow code-point order of the name.
    """
    combos = exact.groupBy("primaryName", "birthYear", "deathYear").agg(
        F.min(exact_join_rank()).alias("_first")
    )
    best = combos.groupBy("primaryName").agg(
        F.min(
            F.struct(
                F.col("birthYear").isNull().alias("_unknown"),
                (-F.coalesce(F.col("birthYear"), F.lit(0))).alias("_younger"),
                F.col("_first"),
                F.col("birthYear"),
                F.col("deathYear"),
            )
        ).alias("_w")
    )
    artists = best.select(
        F.col("primaryName").alias("artist_name"),
        F.col("_w.birthYear").alias("birth_year"),
        F.col("_w.deathYear").alias("death_year"),
    )
    return dense_key(artists, [F.col("artist_name").asc()], "key_artist").select(
        "key_artist", "artist_name", "birth_year", "death_year"
    )


def _artist_keys(artists: DataFrame) -> DataFrame:
    return artists.select("key_artist", F.col("artist_name").alias("primaryName"))


def dim_track(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per cleaned track of an artist of the dimension, which are the
    exact-joined ones; keys by falling popularity, then file line.  Release
    dates become dates (partial dates filled in)."""
    named = tracks.select(
        "track_name", "duration_min", "spotify_url", "album", "release_date",
        F.col("artist").alias("primaryName"), "popularity", "src_line",
    )
    keyed = named.join(_artist_keys(artists), "primaryName")
    ordered = dense_key(
        keyed, [F.col("popularity").desc_nulls_last(), F.col("src_line").asc()], "key_track"
    )
    return ordered.select(
        "key_track",
        "track_name",
        F.col("duration_min").alias("duration_minutes"),
        "spotify_url",
        "album",
        release_day("release_date").alias("release_date"),
        "key_artist",
    )


def dim_title(exact: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per exact-joined title, attributed to the artist on its first
    exact-join row (the artist of its most popular joined track)."""
    first = exact.groupBy("tconst").agg(
        F.min(
            F.struct(
                exact_join_rank().alias("_rank"),
                F.col("primaryName"),
                F.col("primaryTitle"),
                F.col("originalTitle"),
                F.col("isAdult"),
                F.col("runtimeMinutes"),
                F.col("titleType"),
                F.col("startYear"),
                F.col("endYear"),
            )
        ).alias("_w")
    )
    titles = first.select("tconst", "_w.*").drop("_rank")
    return titles.join(_artist_keys(artists), "primaryName").select(
        F.col("tconst").alias("key_title"),
        F.col("primaryTitle").alias("title"),
        F.col("originalTitle").alias("original_title"),
        to_flag("isAdult").alias("is_adult"),
        F.col("runtimeMinutes").alias("runtime_minutes"),
        F.lower("titleType").alias("type"),
        F.col("startYear").alias("start_year"),
        F.col("endYear").alias("end_year"),
        "key_artist",
    )


def _title_genres(exact: DataFrame) -> DataFrame:
    """(tconst, genre, first appearance) for every genre token of a title."""
    firsts = exact.groupBy("tconst", "genres").agg(F.min(exact_join_rank()).alias("_first"))
    return firsts.select(
        "tconst", "_first", F.posexplode(split_tokens("genres")).alias("_pos", "_token")
    ).select("tconst", clean_text("_token").alias("genre"), F.struct("_first", "_pos").alias("_seen"))


def dim_genre(exact: DataFrame) -> DataFrame:
    """Distinct stripped, title-cased genre tokens (empty tokens kept), keyed
    by first appearance: titles in exact-join order, tokens left to right."""
    seen = _title_genres(exact).groupBy("genre").agg(F.min("_seen").alias("_seen"))
    return dense_key(seen, [F.col("_seen").asc()], "key_genre").select("key_genre", "genre")


def bridge_genre(exact: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct (title, genre key) pairs; a repeated genre counts once."""
    pairs = _title_genres(exact).select(F.col("tconst").alias("key_title"), "genre")
    return pairs.join(genres, "genre").select("key_title", "key_genre").distinct()


def _person_professions(exact: DataFrame) -> DataFrame:
    """(primaryName, profession, first appearance) over distinct name and
    profession lists of the exact join; empty tokens are dropped."""
    firsts = exact.groupBy("primaryName", "primaryProfession").agg(
        F.min(exact_join_rank()).alias("_first")
    )
    tokens = firsts.select(
        "primaryName", "_first",
        F.posexplode(split_tokens("primaryProfession")).alias("_pos", "_token"),
    ).select(
        "primaryName", clean_text("_token").alias("profession"), F.struct("_first", "_pos").alias("_seen")
    )
    return tokens.where(F.col("profession") != "")


def dim_profession(exact: DataFrame) -> DataFrame:
    """Every non-empty profession of exact-joined people, keyed by first
    appearance."""
    seen = _person_professions(exact).groupBy("profession").agg(F.min("_seen").alias("_seen"))
    return dense_key(seen, [F.col("_seen").asc()], "key_profession").select("key_profession", "profession")


def bridge_profession(exact: DataFrame, artists: DataFrame, professions: DataFrame) -> DataFrame:
    """Artist and profession keys; namesakes pool their professions."""
    pairs = _person_professions(exact).select("primaryName", "profession")
    return (
        pairs.join(_artist_keys(artists), "primaryName")
        .join(professions, "profession")
        .select("key_artist", "key_profession")
        .distinct()
    )


def fact_track_title(
    matches: DataFrame,
    artists: DataFrame,
    tracks: DataFrame,
    titles: DataFrame,
    track_lookup: str = "name_artist",
) -> DataFrame:
    """Fact rows of matched track-title pairs.

    The artist key comes from the match's person name, the track key from
    the track name and that artist (``track_lookup='name'`` looks tracks up
    by name alone, repeating a match for every artist with a track of that
    name).  Matches without keys are dropped; a track released after the
    title's start year, or with an unknown date, is dropped.

    The tracks are looked up last, as that may make far more rows than there
    are matches. Distinct matches give distinct rows, since a key stands for
    one track, artist or title.
    """
    lookups = {"name_artist": ["track_name", "key_artist"], "name": ["track_name"]}
    if track_lookup not in lookups:
        raise ValueError(f"unknown track_lookup {track_lookup!r}")
    by = lookups[track_lookup]
    title_years = titles.select(F.col("key_title").alias("tconst"), "start_year")
    distinct = matches.select(*LINK_COLUMNS).distinct()
    with_keys = distinct.join(_artist_keys(artists), "primaryName").join(title_years, "tconst")
    with_track = with_keys.join(tracks.select(*by, "key_track", "release_date"), by)
    return with_track.where(F.year("release_date") <= F.col("start_year")).select(
        "key_track",
        F.col("tconst").alias("key_title"),
        "key_artist",
        "popularity",
        F.col("averageRating").alias("average_voting"),
        F.col("numVotes").alias("number_of_votes"),
        F.col("fuzzy_score").alias("fuzzy_match"),
    )
