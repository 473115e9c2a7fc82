"""Analytical queries over the star schema.

Each function takes the eight warehouse tables as a mapping of DataFrames
and returns a DataFrame with stable column names.  Counts named
``title_count`` (per genre or artist) and ``track_count`` (per popularity
bucket) count fact rows, so a title matched by seven tracks counts seven
times.

Means are computed in decimal arithmetic and rounded half away from zero,
so thresholds such as "mean at least 7" are compared exactly.  Bridge hops
that would repeat a fact row per genre or profession are pre-aggregated per
key first wherever only sums and counts are needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackreel.functions.text import exact_mean, popularity_bucket, rounded_mean
from trackreel.operators.keys import dense_key, running_total_before

Tables = Mapping[str, DataFrame]


def _fact(t: Tables) -> DataFrame:
    return t["fact_track_title"]


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast("double")


# -- the seven warehouse reports --------------------------------------------

def artists_high_rated(t: Tables, min_rating: float = 8.0, k: int = 15) -> DataFrame:
    """Top ``k`` artists by distinct titles rated at least ``min_rating``."""
    good = _fact(t).where(F.col("average_voting") >= min_rating)
    per_artist = good.join(t["dim_artist"], "key_artist").groupBy("artist_name").agg(
        F.count_distinct("key_title").alias("high_rated_title_count")
    )
    return per_artist.orderBy(F.desc("high_rated_title_count"), F.asc("artist_name")).limit(k)


def genre_votes(t: Tables) -> DataFrame:
    """Fact rows and summed votes per genre (unweighted bridge hop)."""
    per_title = _fact(t).groupBy("key_title").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("number_of_votes").alias("_votes")
    )
    joined = per_title.join(t["bridge_genre"], "key_title").join(t["dim_genre"], "key_genre")
    return joined.groupBy("genre").agg(
        F.sum("_rows").cast("long").alias("title_count"), F.sum("_votes").cast("long").alias("total_votes")
    ).orderBy(F.col("total_votes").desc_nulls_last(), F.asc("genre"))


def artist_avg_rating(t: Tables, min_titles: int = 2, min_avg: float = 7.0) -> DataFrame:
    """Artists with at least ``min_titles`` fact rows and an exact mean
    rating of at least ``min_avg``; the mean is shown rounded."""
    per_artist = _fact(t).join(t["dim_artist"], "key_artist").groupBy("artist_name").agg(
        exact_mean("average_voting").alias("_mean"), F.count(F.lit(1)).alias("title_count")
    )
    kept = per_artist.where((F.col("title_count") >= min_titles) & (F.col("_mean") >= F.lit(min_avg)))
    return kept.select("artist_name", _round2(F.col("_mean")).alias("avg_rating"), "title_count").orderBy(
        F.desc("avg_rating"), F.asc("artist_name")
    )


def popular_track_titles(t: Tables, min_popularity: int = 85, k: int = 50) -> DataFrame:
    """Detail rows of the ``k`` best-rated matches of very popular tracks."""
    fact = _fact(t).where(F.col("popularity") >= min_popularity)
    tracks = t["dim_track"].select("key_track", "track_name", F.col("release_date").alias("track_release_date"))
    titles = t["dim_title"].select(
        "key_title", F.col("title").alias("title_name"), F.col("start_year").alias("title_start_year")
    )
    artists = t["dim_artist"].select("key_artist", "artist_name")
    joined = fact.join(tracks, "key_track").join(titles, "key_title").join(artists, "key_artist")
    top = joined.orderBy(
        F.desc("average_voting"), F.asc("key_track"), F.asc("key_title"), F.asc("key_artist"), F.desc("popularity")
    ).limit(k)
    return top.select(
        "track_name", "artist_name", "track_release_date", "title_name", "title_start_year", "popularity",
        "average_voting",
    )


def popularity_bucket_rating(t: Tables) -> DataFrame:
    """Mean rating and fact rows per track popularity bucket."""
    return (
        _fact(t)
        .groupBy(popularity_bucket("popularity").alias("popularity_bucket"))
        .agg(rounded_mean("average_voting").alias("avg_rating"), F.count(F.lit(1)).alias("track_count"))
        .orderBy(F.desc("avg_rating"), F.asc("popularity_bucket"))
    )


def professions_high_rated(t: Tables, min_rating: float = 8.0) -> DataFrame:
    """Fact rows rated at least ``min_rating`` per profession of the artist."""
    per_artist = (
        _fact(t).where(F.col("average_voting") >= min_rating).groupBy("key_artist").agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = per_artist.join(t["bridge_profession"], "key_artist").join(t["dim_profession"], "key_profession")
    return joined.groupBy("profession").agg(F.sum("_rows").cast("long").alias("high_rated_count")).orderBy(
        F.desc("high_rated_count"), F.asc("profession")
    )


def title_type_rating(t: Tables) -> DataFrame:
    """Distinct matched tracks and mean rating per title type."""
    joined = _fact(t).join(t["dim_title"].select("key_title", "type"), "key_title")
    return joined.groupBy(F.col("type").alias("title_type")).agg(
        F.count_distinct("key_track").alias("track_count"), rounded_mean("average_voting").alias("avg_rating")
    ).orderBy(F.desc("track_count"), F.asc("title_type"))


# -- denormalised views -------------------------------------------------------

FACT_COLUMNS = [
    "key_track", "key_title", "key_artist", "popularity", "average_voting", "number_of_votes", "fuzzy_match",
]


def fact_wide_view(t: Tables) -> DataFrame:
    """Every fact row with its track, title and artist attributes."""
    tracks = t["dim_track"].select("key_track", "track_name", "album", "release_date", "duration_minutes")
    titles = t["dim_title"].select("key_title", "title", "type", "start_year")
    artists = t["dim_artist"].select("key_artist", "artist_name", "birth_year")
    return (
        _fact(t).join(tracks, "key_track").join(titles, "key_title").join(artists, "key_artist")
        .select(*FACT_COLUMNS, "track_name", "album", "release_date", "duration_minutes", "title", "type",
                "start_year", "artist_name", "birth_year")
    )


def fact_by_genre(t: Tables) -> DataFrame:
    """Each fact row once per genre of its title (unweighted)."""
    genres = t["bridge_genre"].join(t["dim_genre"], "key_genre").select("key_title", "genre")
    return _fact(t).join(genres, "key_title").select(*FACT_COLUMNS, "genre")


def fact_by_profession(t: Tables) -> DataFrame:
    """Each fact row once per profession of its artist, pooled over namesakes."""
    profs = t["bridge_profession"].join(t["dim_profession"], "key_profession").select("key_artist", "profession")
    return _fact(t).join(profs, "key_artist").select(*FACT_COLUMNS, "profession")


# -- per-group summaries --------------------------------------------------------

def genre_avg_rating(t: Tables) -> DataFrame:
    return fact_by_genre(t).groupBy("genre").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("key_title").alias("distinct_titles"),
        F.count_distinct("key_track").alias("distinct_tracks"),
        rounded_mean("average_voting").alias("avg_rating"),
    )


def profession_avg_rating(t: Tables) -> DataFrame:
    return fact_by_profession(t).groupBy("profession").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("key_artist").alias("distinct_artists"),
        rounded_mean("average_voting").alias("avg_rating"),
    )


def _pearson(x: str, y: str) -> list[Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count(xv)
    vx, vy = F.var_pop(xv), F.var_pop(yv)
    # Built from population moments rather than corr(), whose division by a
    # zero deviation fails under ANSI arithmetic for one-row or flat groups.
    r = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(F.covar_pop(xv, yv), F.sqrt(vx * vy)))
    return [
        n.alias("pairs"),
        F.avg(xv).alias("mean_popularity"),
        F.avg(yv).alias("mean_rating"),
        r.alias("pearson_r"),
    ]


def popularity_rating_correlation(t: Tables) -> DataFrame:
    """Pearson correlation of track popularity and title rating."""
    return _fact(t).agg(*_pearson("popularity", "average_voting"))


def popularity_rating_correlation_by_type(t: Tables) -> DataFrame:
    joined = _fact(t).join(t["dim_title"].select("key_title", "type"), "key_title")
    return joined.groupBy("type").agg(*_pearson("popularity", "average_voting"))


def popularity_rating_correlation_by_genre(t: Tables) -> DataFrame:
    """Pearson correlation of popularity and rating over the fact rows of
    each genre (a fact row counts once per genre of its title)."""
    return fact_by_genre(t).groupBy("genre").agg(*_pearson("popularity", "average_voting"))


def popularity_rating_regression(t: Tables) -> DataFrame:
    """Least-squares line of rating on popularity, with its r squared."""
    f = _fact(t).where(F.col("popularity").isNotNull() & F.col("average_voting").isNotNull())
    x, y = F.col("popularity").cast("double"), F.col("average_voting")
    stats = f.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.try_divide(F.col("cxy"), F.col("vx")))
    intercept = F.when(F.col("n") >= 2, F.col("my") - F.coalesce(slope, F.lit(0.0)) * F.col("mx"))
    r2 = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")),
    )
    return stats.select("n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _average_ranks(pairs: DataFrame, groups: list[str], value: str, rank: str) -> DataFrame:
    """Average rank of every distinct ``value`` within its group.

    ``pairs`` holds distinct pairs of values with their number, ``_n``. A running
    total over the sorted values gives the number of rows below each one.
    """
    counts = pairs.groupBy(*groups, value).agg(F.sum("_n").alias("_n"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value)]
    below = running_total_before(counts, order, "_n", "_below")
    if groups:
        start = below.groupBy(*groups).agg(F.min("_below").alias("_start"))
        below = _join_null_safe(below, start, groups).withColumn("_below", F.col("_below") - F.col("_start"))
    avg_rank = F.col("_below").cast("double") + (F.col("_n").cast("double") + 1.0) / 2.0
    return below.select(*groups, value, avg_rank.alias(rank))


def _spearman(f: DataFrame, groups: list[str]) -> DataFrame:
    """Rank correlation of popularity and rating for each group.

    Both measures have few distinct values, so the fact rows are counted for each pair of values
    first, with a map-side combine; only these counts are ranked and joined.
    """
    x, y = "popularity", "average_voting"
    known = f.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = known.groupBy(*groups, x, y).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    ranked = _join_null_safe(pairs, _average_ranks(pairs, groups, x, "_rx"), [*groups, x])
    ranked = _join_null_safe(ranked, _average_ranks(pairs, groups, y, "_ry"), [*groups, y])
    sizes = pairs.groupBy(*groups).agg(F.sum("_n").alias("pairs"))
    if groups:
        ranked = _join_null_safe(ranked, sizes, groups)
    else:
        ranked = ranked.withColumn("pairs", F.lit(sizes.first().pairs or 0).cast("long"))
    # Ranks from 1 to n have the mean (n + 1) / 2, ties or not.
    dx, dy = (F.col(r) - (F.col("pairs") + 1) / 2 for r in ("_rx", "_ry"))
    total = lambda product: F.sum(F.col("_n") * product)
    n, vx, vy = F.coalesce(F.max("pairs"), F.lit(0)), total(dx * dx), total(dy * dy)
    rho = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(total(dx * dy), F.sqrt(vx * vy)))
    return ranked.groupBy(*groups).agg(n.alias("pairs"), rho.alias("spearman_rho"))


def popularity_rating_rank_correlation(t: Tables) -> DataFrame:
    """Spearman rank correlation of track popularity and title rating over
    the fact rows with both values (ties take their average rank); unlike
    Pearson's r it does not hinge on the long tails of either measure."""
    return _spearman(_fact(t), [])


def popularity_rating_rank_correlation_by_type(t: Tables) -> DataFrame:
    """Spearman rank correlation per title type, ranks taken within the type."""
    joined = _fact(t).join(t["dim_title"].select("key_title", "type"), "key_title")
    return _spearman(joined, ["type"])


def popularity_rating_correlation_by_decade(t: Tables) -> DataFrame:
    """Pearson and Spearman correlation of popularity and rating per track
    release decade (null for tracks without a release date), to see whether
    the relation changes over time."""
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    tracks = t["dim_track"].select("key_track", decade.alias("decade"))
    f = _fact(t).join(tracks, "key_track")
    pearson = f.groupBy("decade").agg(*_pearson("popularity", "average_voting"))
    ranks = _spearman(f, ["decade"]).drop("pairs")
    return _join_null_safe(pearson, ranks, ["decade"], "left")


def votes_weighted_artist_rating(t: Tables) -> DataFrame:
    """Vote-weighted mean rating per artist name."""
    f = _fact(t).join(t["dim_artist"].select("key_artist", "artist_name"), "key_artist")
    votes = F.col("number_of_votes")
    agg = f.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(votes).cast("long").alias("total_votes"),
        F.sum(F.col("average_voting") * votes).alias("_weighted"),
    )
    return agg.select(
        "artist_name", "fact_rows", "total_votes",
        F.when(F.col("total_votes") != 0, F.try_divide(F.col("_weighted"), F.col("total_votes"))).alias("weighted_rating"),
    )


def _top_n(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """Rows ranked 1..n per group; Spark limits each group map-side first."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_tracks_per_title(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` most popular matched tracks of every title."""
    best = _fact(t).groupBy("key_title", "key_track").agg(F.max("popularity").alias("popularity"))
    top = _top_n(best, "key_title", [F.col("popularity").desc_nulls_last(), F.asc("key_track")], n)
    return top.join(t["dim_track"].select("key_track", "track_name"), "key_track").select(
        "key_title", "rank", "key_track", "track_name", "popularity"
    )


def top_titles_per_artist(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` best-rated titles each artist's tracks are matched to."""
    f = _fact(t).join(t["dim_artist"].select("key_artist", "artist_name"), "key_artist")
    best = f.groupBy("artist_name", "key_title").agg(F.max("average_voting").alias("average_voting"))
    top = _top_n(best, "artist_name", [F.desc("average_voting"), F.asc("key_title")], n)
    return top.join(t["dim_title"].select("key_title", "title"), "key_title").select(
        "artist_name", "rank", "key_title", "title", "average_voting"
    )


def artist_rating_rank(t: Tables) -> DataFrame:
    """Dense rank of artists by exact mean rating.

    The rank of a mean is its position among the distinct means, numbered by
    a distributed sort instead of one unpartitioned window.
    """
    f = _fact(t).join(t["dim_artist"].select("key_artist", "artist_name"), "key_artist")
    per_artist = f.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_mean("average_voting").alias("_mean")
    )
    ranks = dense_key(per_artist.select("_mean").distinct(), [F.desc("_mean")], "dense_rank")
    return per_artist.join(ranks, "_mean").select(
        "artist_name", "fact_rows", _round2(F.col("_mean")).alias("avg_rating"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
    )


def genre_cooccurrence(t: Tables) -> DataFrame:
    """Titles carrying both genres of every co-occurring pair."""
    g = t["bridge_genre"].join(t["dim_genre"], "key_genre").select("key_title", "genre").distinct()
    a, b = g.alias("a"), g.alias("b")
    pairs = a.join(b, (F.col("a.key_title") == F.col("b.key_title")) & (F.col("a.genre") < F.col("b.genre")))
    return pairs.groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def profession_genre_matrix(t: Tables) -> DataFrame:
    """Fact rows and mean rating per (artist profession, title genre).

    Fact rows are first summed per (artist, title), so the expansion by both
    bridges multiplies key pairs, not fact rows.
    """
    per_pair = _fact(t).groupBy("key_artist", "key_title").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("average_voting").cast("decimal(18,10)")).alias("_sum")
    )
    profs = t["bridge_profession"].join(t["dim_profession"], "key_profession").select("key_artist", "profession")
    genres = t["bridge_genre"].join(t["dim_genre"], "key_genre").select("key_title", "genre")
    joined = per_pair.join(profs, "key_artist").join(genres, "key_title")
    agg = joined.groupBy("profession", "genre").agg(
        F.sum("_rows").cast("long").alias("fact_rows"), F.sum("_sum").alias("_sum")
    )
    return agg.select("profession", "genre", "fact_rows", _round2(F.col("_sum") / F.col("fact_rows")).alias("avg_rating"))


def approx_distinct_tracks_per_genre(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Exact fact rows and HyperLogLog++ distinct tracks per genre."""
    return fact_by_genre(t).groupBy("genre").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.approx_count_distinct("key_track", rsd).alias("approx_tracks")
    )


def approx_popularity_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per title type."""
    joined = _fact(t).join(t["dim_title"].select("key_title", "type"), "key_title")
    q = joined.groupBy("type").agg(
        F.count("popularity").alias("n"),
        F.percentile_approx("popularity", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.where(F.col("n") > 0).select(
        "type", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def type_bucket_rollup(t: Tables) -> DataFrame:
    """Fact rows and mean rating by type and popularity bucket, with
    subtotals per type and a grand total."""
    joined = _fact(t).join(t["dim_title"].select("key_title", "type"), "key_title").withColumn(
        "popularity_bucket", popularity_bucket("popularity")
    )
    rolled = joined.rollup("type", "popularity_bucket").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("fact_rows"),
        rounded_mean("average_voting").alias("avg_rating"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "type").otherwise("total")
    return rolled.select(level.alias("level"), "type", "popularity_bucket", "fact_rows", "avg_rating")


def rating_histogram(t: Tables) -> DataFrame:
    return _fact(t).groupBy(F.floor("average_voting").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("key_title").alias("distinct_titles")
    )


def release_gap_distribution(t: Tables) -> DataFrame:
    wide = fact_wide_view(t)
    gap = (F.col("start_year") - F.year("release_date")).cast("int")
    return wide.groupBy(gap.alias("gap_years")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("key_track").alias("distinct_tracks")
    )


def decade_popularity_rating(t: Tables) -> DataFrame:
    wide = fact_wide_view(t)
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return wide.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        exact_mean("popularity").cast("double").alias("mean_popularity"),
        rounded_mean("average_voting").alias("avg_rating"),
    )


def title_track_counts(t: Tables) -> DataFrame:
    return _fact(t).groupBy("key_title").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("key_track").alias("distinct_tracks"),
        F.count_distinct("key_artist").alias("distinct_artists"),
        F.max("popularity").alias("max_popularity"),
    )


def artist_collaborations(t: Tables) -> DataFrame:
    """Pairs of artists whose tracks are matched to the same title."""
    links = _fact(t).select("key_title", "key_artist").distinct()
    a, b = links.alias("a"), links.alias("b")
    pairs = a.join(
        b, (F.col("a.key_title") == F.col("b.key_title")) & (F.col("a.key_artist") < F.col("b.key_artist"))
    ).groupBy(F.col("a.key_artist").alias("key_artist_a"), F.col("b.key_artist").alias("key_artist_b")).agg(
        F.count(F.lit(1)).alias("shared_titles")
    )
    names = t["dim_artist"].select("key_artist", "artist_name")
    na = names.select(F.col("key_artist").alias("key_artist_a"), F.col("artist_name").alias("artist_a"))
    nb = names.select(F.col("key_artist").alias("key_artist_b"), F.col("artist_name").alias("artist_b"))
    return pairs.join(na, "key_artist_a").join(nb, "key_artist_b").select(
        "key_artist_a", "key_artist_b", "artist_a", "artist_b", "shared_titles"
    )
