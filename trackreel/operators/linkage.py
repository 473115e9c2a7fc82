"""Joins that link cleaned tracks to the titles their artists are known for.

* ``rated_titles``: cleaned titles with their cleaned rating.
* ``credits``: one row per person and rated known-for title.
* ``tracks_credits_exact``: tracks whose cleaned artist equals a cleaned
  person name; with each artist's first track it feeds the dimensions.
* ``link_candidates``: tracks and credits whose names share a matching key.
  ``prepared_candidates`` adds what the matchers derive from their texts.
* ``inclusion_matches`` / ``fuzzy_matches`` / ``fuzzy_only_matches`` /
  ``link_tracks_titles``: the record-linkage decision over the candidates.

Every join is an equi-join.  The title and similarity tests are residual
filters on the blocked candidate pairs, and the cheap release-year test runs
before the Python scorer.  A name with many tracks and many credits makes a
pair of each, so what only one side decides (dates, matching keys) is derived
before the join, once for each track or credit.  A blocking key held by many tracks (one artist
holds about a tenth of all listings) is a skewed join key; adaptive query
execution splits such partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackreel.functions.similarity import pair_scores
from trackreel.functions.text import confidence_band, match_key, release_precision, release_year, split_tokens
from trackreel.operators.dedup import best_per_key

FUZZY_THRESHOLD = 50.0

RATED_TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres", "averageRating", "numVotes",
]
CREDIT_COLUMNS = [
    "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
    "person_line", "known_pos", *RATED_TITLE_COLUMNS,
]
EXACT_COLUMNS = [
    "track_name", "artist", "album", "release_date", "popularity", "spotify_url",
    "id", "duration_min", "track_line",
    *[c for c in CREDIT_COLUMNS],
]
CANDIDATE_COLUMNS = [
    "track_name", "artist", "album", "release_date", "popularity", "track_line",
    "artist_key", "nconst", "primaryName", "person_line", "known_pos", "tconst",
    "primaryTitle", "originalTitle", "startYear", "averageRating", "numVotes",
]
CANDIDATE_KEY = ["track_line", "nconst", "known_pos"]
MATCH_COLUMNS = [
    "track_line", "nconst", "known_pos", "track_name", "artist", "primaryName",
    "tconst", "primaryTitle", "release_date", "startYear", "popularity",
    "averageRating", "numVotes", "match_type", "fuzzy_score",
]
SCORE_COLUMNS = [
    "token_set_primary", "token_set_original", "partial_primary", "partial_original",
]
LINK_COLUMNS = [
    "track_name", "primaryName", "tconst", "popularity", "averageRating", "numVotes", "fuzzy_score",
]

#: A match without one of these isn't complete.
REQUIRED = ["release_date", "startYear", "track_name", "primaryName", "tconst", "averageRating", "numVotes"]


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of cleaned titles and ratings on the unique ``tconst``."""
    return titles.drop("src_line").join(ratings.drop("src_line"), "tconst").select(*RATED_TITLE_COLUMNS)


def credits(people: DataFrame, rated: DataFrame) -> DataFrame:
    """One row per (person, known-for position) whose id is a rated title."""
    tokens = people.select(
        "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
        F.col("src_line").alias("person_line"),
        F.posexplode(split_tokens("knownForTitles")).alias("known_pos", "tconst"),
    )
    return tokens.join(rated, "tconst").select(*CREDIT_COLUMNS)


def _tracks_side(tracks: DataFrame) -> DataFrame:
    return tracks.withColumnRenamed("src_line", "track_line")


def tracks_credits_exact(tracks: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """Tracks joined to credits on exact cleaned-name equality, many-to-many."""
    t = _tracks_side(tracks)
    return t.join(credit_rows, t["artist"] == credit_rows["primaryName"]).select(*EXACT_COLUMNS)


def first_tracks(tracks: DataFrame) -> DataFrame:
    """The track of each artist that comes first in exact-join order.

    Joined to the credits it gives one row for each credit, the first of those that the credit
    has in the whole exact join, whose rows grow with the product of a name's tracks and credits.
    """
    return best_per_key(tracks, ["artist"], by="popularity")


def exact_join_rank() -> Column:
    """The exact-join order as one comparable struct (smaller comes first)."""
    return F.struct(
        F.col("popularity").isNull().alias("p0"),
        (-F.coalesce(F.col("popularity"), F.lit(0))).alias("p1"),
        F.col("track_line").alias("p2"),
        F.col("person_line").alias("p3"),
        F.col("known_pos").alias("p4"),
    )


def _original_or_nan(col: str = "originalTitle") -> Column:
    return F.coalesce(F.col(col), F.lit("Nan"))


def _of_track() -> dict[str, Column]:
    """What the matchers derive from a track alone: the text that is compared and the release year."""
    return {
        "_track": F.coalesce(match_key("track_name"), F.lit("")),
        "_released": release_year("release_date"),
        "_precision": release_precision("release_date"),
    }


def _of_title() -> dict[str, Column]:
    """What the matchers derive from a title alone: the texts of both its forms that are compared."""
    return {
        "_primary": F.coalesce(match_key("primaryTitle"), F.lit("")),
        "_original": F.coalesce(match_key(_original_or_nan()), F.lit("")),
    }


#: What is compared: matching keys of the track name and of both title forms; the album is not.
SCORED_TEXTS = ["_track", "_primary", "_original"]


def _with_derived(candidates: DataFrame, *names: str) -> DataFrame:
    """``candidates`` with the derived columns ``names``, which prepared ones have already."""
    derived = {**_of_track(), **_of_title()}
    return candidates.withColumns({n: derived[n] for n in names if n not in candidates.columns})


def prepared_candidates(tracks: DataFrame, credit_rows: DataFrame, match_empty_key: bool = False) -> DataFrame:
    """Pair tracks and credits whose names share a non-empty matching key, with what the matchers derive.

    A name without ASCII letters or digits reduces to the empty key; pairing
    all of those with one another would make false matches and one hot
    partition, so the empty key joins only when ``match_empty_key`` is set.
    """
    t = _tracks_side(tracks).withColumns({"artist_key": match_key("artist"), **_of_track()})
    c = credit_rows.withColumns({"_name_key": match_key("primaryName"), **_of_title()})
    if not match_empty_key:
        t = t.where(F.col("artist_key") != "")
        c = c.where(F.col("_name_key") != "")
    return t.join(c, t["artist_key"] == c["_name_key"]).select(*CANDIDATE_COLUMNS, *_of_track(), *_of_title())


def link_candidates(tracks: DataFrame, credit_rows: DataFrame, match_empty_key: bool = False) -> DataFrame:
    """The pairs of ``prepared_candidates`` alone."""
    return prepared_candidates(tracks, credit_rows, match_empty_key).select(*CANDIDATE_COLUMNS)


def _released_in_time(partial_dates: str = "keep") -> Column:
    """Release year no later than the title's start year.

    ``partial_dates='drop'`` lets only full ``yyyy-MM-dd`` dates pass;
    ``'keep'`` also accepts ``yyyy`` and ``yyyy-MM``.
    """
    in_time = F.col("_released") <= F.col("startYear")
    if partial_dates == "drop":
        return in_time & (F.col("_precision") == "day")
    if partial_dates != "keep":
        raise ValueError(f"unknown partial_dates {partial_dates!r}")
    return in_time


def title_scores(candidates: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The four similarity scores of every distinct track name and title that ``candidates`` pair.

    Many pairs share their texts, and these are scored once. Texts that ``known``, an earlier
    result, already has keep their scores; only the others are scored.
    """
    texts = SCORED_TEXTS
    new = _with_derived(candidates, *texts).select(*texts).distinct()
    if known is not None:
        new = new.join(known, texts, "left_anti")
    # Few bytes, but much work: without a fixed number of partitions they would all go to one task.
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = new.repartition(partitions, *texts)
    scored = new.withColumn("_scores", pair_scores(*[F.col(n) for n in texts]))
    scored = scored.select(*texts, *[F.col(f"_scores.{c}").alias(c) for c in SCORE_COLUMNS])
    return scored if known is None else known.unionByName(scored)


def score_candidates(candidates: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Add the four similarity scores and their maximum, ``fuzzy_score``.

    ``scores`` is a result of ``title_scores`` that covers all of ``candidates``.
    """
    scores = title_scores(candidates) if scores is None else scores
    scored = _with_derived(candidates, *SCORED_TEXTS).join(scores, SCORED_TEXTS).drop(*SCORED_TEXTS)
    return scored.withColumn("fuzzy_score", F.greatest(*[F.col(c) for c in SCORE_COLUMNS]))


def candidate_pair_scores(candidates: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    return score_candidates(candidates, scores).select(*CANDIDATE_KEY, *SCORE_COLUMNS, "fuzzy_score")


def released_in_time(candidates: DataFrame, partial_dates: str = "keep") -> DataFrame:
    """Candidates whose track was released no later than the title started."""
    return _with_derived(candidates, "_released", "_precision").where(_released_in_time(partial_dates))


def inclusion_matches(candidates: DataFrame, partial_dates: str = "keep") -> DataFrame:
    """Title text contained in the track name or album, released in time.

    Plain lower-cased substrings, punctuation kept, no word boundaries; a
    missing original title counts as ``Nan``.
    """
    name, album = F.lower("track_name"), F.lower("album")
    primary, original = F.lower("primaryTitle"), F.lower(_original_or_nan())
    contained = (
        F.contains(name, primary) | F.contains(name, original)
        | F.contains(album, primary) | F.contains(album, original)
    )
    return (
        released_in_time(candidates, partial_dates)
        .where(F.coalesce(contained, F.lit(False)))
        .withColumn("match_type", F.lit("inclusion"))
        .withColumn("fuzzy_score", F.lit(None).cast("double"))
        .select(*MATCH_COLUMNS)
    )


def fuzzy_matches(
    candidates: DataFrame,
    threshold: float = FUZZY_THRESHOLD,
    partial_dates: str = "keep",
    scores: DataFrame | None = None,
) -> DataFrame:
    """Candidates scoring at least ``threshold``, released in time, with a
    confidence band.  The release-year test runs before scoring."""
    return (
        score_candidates(released_in_time(candidates, partial_dates), scores)
        .where(F.col("fuzzy_score") >= threshold)
        .withColumn("match_type", F.lit("fuzzy"))
        .select(*MATCH_COLUMNS, confidence_band("fuzzy_score").alias("confidence"))
    )


def fuzzy_only_matches(fuzzy: DataFrame, inclusion: DataFrame) -> DataFrame:
    """Fuzzy rows whose (track_name, artist, title text) containment missed."""
    keys = ["track_name", "artist", "primaryTitle"]
    return fuzzy.join(inclusion.select(*keys).distinct(), keys, "left_anti")


def link_tracks_titles(inclusion: DataFrame, fuzzy_only: DataFrame) -> DataFrame:
    """Containment matches plus fuzzy-only matches, complete and distinct."""
    both = inclusion.select(*MATCH_COLUMNS).unionByName(fuzzy_only.select(*MATCH_COLUMNS))
    return both.dropna(subset=REQUIRED).select(*LINK_COLUMNS).distinct()


def match_summary(inclusion: DataFrame, fuzzy_only: DataFrame, links: DataFrame) -> DataFrame:
    """One row: containment rows, fuzzy-only rows and final distinct matches."""
    counts = [
        inclusion.select(F.lit("inclusion_rows").alias("k")),
        fuzzy_only.select(F.lit("fuzzy_rows").alias("k")),
        links.select(F.lit("final_rows").alias("k")),
    ]
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return union.agg(
        *[F.count_if(F.col("k") == name).alias(name) for name in ["inclusion_rows", "fuzzy_rows", "final_rows"]]
    )
