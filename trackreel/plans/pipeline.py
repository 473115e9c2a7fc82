"""The batch job from four raw deliveries to eight warehouse tables.

``Pipeline`` composes the cleaning, linkage and star-schema operators and
persists every stage once (see ``sources.stages``), so the exact join and
the matches are computed once per input and every later job reads them
back instead of recomputing a long lineage.  Stages are keyed by a
fingerprint of the input files, so changed inputs never reuse old output.

``publish_warehouse`` validates the eight built tables and, only if none
breaks a constraint, records them as the new current warehouse in one
manifest append: readers see the previous warehouse or the new one, never
a mix.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackreel.operators import cleaning, dimensional, guests, linkage, probability, quality
from trackreel.sources.deliveries import numbered_deliveries
from trackreel.sources.raw import RAW_SCHEMAS, raw_path, read_all_raw
from trackreel.sources.stages import StageStore, input_fingerprint, workspace_root

_PIPELINES: dict[tuple[int, str, str], "Pipeline"] = {}

WAREHOUSE_SCHEMA = "version string, table_name string, path string, committed_at double"


@dataclass(frozen=True)
class LinkOptions:
    """Choices of the record linkage.

    ``match_empty_key`` also pairs names whose matching key is empty (no
    ASCII letter or digit), which pairs all such names with one another;
    ``fuzzy_threshold`` is the lowest similarity score that matches;
    ``partial_dates='drop'`` lets only full release dates pass the
    release-year test of the matchers.
    """

    match_empty_key: bool = False
    fuzzy_threshold: float = linkage.FUZZY_THRESHOLD
    partial_dates: str = "keep"

    def tag(self) -> str:
        """Suffix of the stage folder; empty for the defaults."""
        if self == LinkOptions():
            return ""
        return "-" + hashlib.sha256(repr(self).encode()).hexdigest()[:8]


class Pipeline:
    """Lazily built, persisted stages of one set of raw deliveries."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        root: str | None = None,
        reuse: bool = True,
        raw: Mapping[str, DataFrame] | None = None,
        options: LinkOptions = LinkOptions(),
    ):
        """Stages of the raw tables in ``data_dir`` (or of ``raw`` frames,
        which need an explicit ``root``), stored under ``root`` or under a
        folder named by the input fingerprint."""
        self.spark = spark
        if raw is not None:
            if root is None:
                raise ValueError("a root is needed for raw frames")
            self.raw = dict(raw)
        else:
            data_dir = data_dir.rstrip("/")
            self.raw = read_all_raw(spark, data_dir)
            if root is None:
                paths = [raw_path(data_dir, n) for n in RAW_SCHEMAS]
                root = f"{workspace_root(spark)}/{input_fingerprint(spark, paths)}"
        self.data_dir = data_dir
        self.options = options
        self.root = root.rstrip("/") + options.tag()
        self.store = StageStore(spark, f"{self.root}/stages", reuse=reuse)

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Pipeline":
        """One shared pipeline per session and state of the input folder; changed files give a new one."""
        fingerprint = input_fingerprint(spark, [raw_path(data_dir.rstrip("/"), n) for n in RAW_SCHEMAS])
        key = (id(spark), fingerprint, workspace_root(spark))
        if key not in _PIPELINES:
            _PIPELINES[key] = cls(spark, data_dir)
        return _PIPELINES[key]

    @classmethod
    def for_deliveries(cls, spark: SparkSession, paths: dict[str, str], options: LinkOptions = LinkOptions()) -> "Pipeline":
        """Stages of the four source files as delivered: ``paths`` names the file or folder of each raw table."""
        root = f"{workspace_root(spark)}/{input_fingerprint(spark, list(paths.values()))}"
        pipeline = cls(spark, root=root, raw={}, options=options)
        pipeline.raw = numbered_deliveries(spark, paths, pipeline._stage)
        return pipeline

    def _stage(self, name, build) -> DataFrame:
        return self.store.get(name, build)

    # -- cleaning ----------------------------------------------------------
    def clean_tracks(self) -> DataFrame:
        return self._stage("clean_tracks", lambda: cleaning.clean_tracks(self.raw["tracks"]))

    def clean_titles(self) -> DataFrame:
        return self._stage("clean_titles", lambda: cleaning.clean_titles(self.raw["titles"]))

    def clean_ratings(self) -> DataFrame:
        return self._stage("clean_ratings", lambda: cleaning.clean_ratings(self.raw["ratings"]))

    def clean_people(self) -> DataFrame:
        return self._stage("clean_people", lambda: cleaning.clean_people(self.raw["people"]))

    def cleaning_rejects(self) -> DataFrame:
        def build():
            parts = [
                cleaning.track_rejects(self.raw["tracks"], self.clean_tracks()),
                cleaning.title_rejects(self.raw["titles"]),
                cleaning.rating_rejects(self.raw["ratings"]),
                cleaning.people_rejects(self.raw["people"]),
            ]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out

        return self._stage("cleaning_rejects", build)

    # -- joins and linkage ---------------------------------------------------
    def rated_titles(self) -> DataFrame:
        return self._stage("rated_titles", lambda: linkage.rated_titles(self.clean_titles(), self.clean_ratings()))

    def credits(self) -> DataFrame:
        return self._stage("credits", lambda: linkage.credits(self.clean_people(), self.rated_titles()))

    def tracks_credits_exact(self) -> DataFrame:
        return self._stage(
            "tracks_credits_exact", lambda: linkage.tracks_credits_exact(self.clean_tracks(), self.credits())
        )

    def first_tracks_exact(self) -> DataFrame:
        """The exact join of each artist's first track: all that the dimensions need of the whole one."""
        return self._stage(
            "first_tracks_exact",
            lambda: linkage.tracks_credits_exact(linkage.first_tracks(self.clean_tracks()), self.credits()),
        )

    def prepared_candidates(self) -> DataFrame:
        return self._stage(
            "link_candidates",
            lambda: linkage.prepared_candidates(self.clean_tracks(), self.credits(), self.options.match_empty_key),
        )

    def link_candidates(self) -> DataFrame:
        return self.prepared_candidates().select(*linkage.CANDIDATE_COLUMNS)

    def candidate_pair_scores(self) -> DataFrame:
        def build():
            candidates = self.prepared_candidates()
            return linkage.candidate_pair_scores(candidates, linkage.title_scores(candidates, self.title_scores()))

        return self._stage("candidate_pair_scores", build)

    def pair_features(self) -> DataFrame:
        """What is known of each candidate pair of a track and a title, as numbers to learn from."""
        def build():
            candidates = self.prepared_candidates()
            return probability.pair_features(candidates, linkage.title_scores(candidates, self.title_scores()))

        return self._stage("pair_features", build)

    def known_scores(self) -> DataFrame | None:
        """Similarity scores from an earlier build, if there is one."""
        return None

    def title_scores(self) -> DataFrame:
        """Similarity scores of the texts of candidates that were released in time."""
        return self._stage(
            "title_scores",
            lambda: linkage.title_scores(
                linkage.released_in_time(self.prepared_candidates(), self.options.partial_dates), self.known_scores()
            ),
        )

    def inclusion_matches(self) -> DataFrame:
        return self._stage(
            "inclusion_matches",
            lambda: linkage.inclusion_matches(self.prepared_candidates(), self.options.partial_dates),
        )

    def fuzzy_matches(self) -> DataFrame:
        return self._stage(
            "fuzzy_matches",
            lambda: linkage.fuzzy_matches(
                self.prepared_candidates(), self.options.fuzzy_threshold, self.options.partial_dates, self.title_scores()
            ),
        )

    def fuzzy_only_matches(self) -> DataFrame:
        return linkage.fuzzy_only_matches(self.fuzzy_matches(), self.inclusion_matches())

    def link_tracks_titles(self) -> DataFrame:
        return self._stage(
            "link_tracks_titles",
            lambda: linkage.link_tracks_titles(self.inclusion_matches(), self.fuzzy_only_matches()),
        )

    def match_summary(self) -> DataFrame:
        return linkage.match_summary(self.inclusion_matches(), self.fuzzy_only_matches(), self.link_tracks_titles())

    def matches_of(self, listings: DataFrame) -> DataFrame:
        """What each of ``listings`` matches: its ``track_line`` and the columns of the matches.

        Texts that the cleaned tracks share keep their scores.
        """
        found = linkage.prepared_candidates(listings, self.credits(), self.options.match_empty_key).checkpoint()
        dates, threshold = self.options.partial_dates, self.options.fuzzy_threshold
        scores = linkage.title_scores(linkage.released_in_time(found, dates), self.title_scores())
        inclusion = linkage.inclusion_matches(found, dates)
        similar = linkage.fuzzy_matches(found, threshold, dates, scores)
        same_title = ["track_line", "primaryTitle"]
        similar = similar.join(inclusion.select(*same_title).distinct(), same_title, "left_anti")
        both = inclusion.unionByName(similar.select(*linkage.MATCH_COLUMNS)).dropna(subset=linkage.REQUIRED)
        return both.select("track_line", *linkage.LINK_COLUMNS).distinct()

    def guest_links(self) -> DataFrame:
        """Matches by guests, shared credits and names in other scripts, which the artist's key misses."""
        def build():
            pairs = guests.guest_candidates(self.clean_tracks(), self.credits(), self.link_candidates())
            candidates = self._stage("guest_candidates", lambda: pairs)
            inclusion = linkage.inclusion_matches(candidates, self.options.partial_dates)
            fuzzy = linkage.fuzzy_matches(candidates, self.options.fuzzy_threshold, self.options.partial_dates)
            return linkage.link_tracks_titles(inclusion, linkage.fuzzy_only_matches(fuzzy, inclusion))

        return self._stage("guest_links", build)

    # -- star schema ---------------------------------------------------------
    def dim_artist(self) -> DataFrame:
        return self._stage("dim_artist", lambda: dimensional.dim_artist(self.first_tracks_exact()))

    def dim_track(self) -> DataFrame:
        return self._stage("dim_track", lambda: dimensional.dim_track(self.clean_tracks(), self.dim_artist()))

    def dim_title(self) -> DataFrame:
        return self._stage("dim_title", lambda: dimensional.dim_title(self.first_tracks_exact(), self.dim_artist()))

    def dim_genre(self) -> DataFrame:
        return self._stage("dim_genre", lambda: dimensional.dim_genre(self.first_tracks_exact()))

    def bridge_genre(self) -> DataFrame:
        return self._stage(
            "bridge_genre", lambda: dimensional.bridge_genre(self.first_tracks_exact(), self.dim_genre())
        )

    def dim_profession(self) -> DataFrame:
        return self._stage("dim_profession", lambda: dimensional.dim_profession(self.first_tracks_exact()))

    def bridge_profession(self) -> DataFrame:
        return self._stage(
            "bridge_profession",
            lambda: dimensional.bridge_profession(self.first_tracks_exact(), self.dim_artist(), self.dim_profession()),
        )

    def fact_track_title(self) -> DataFrame:
        return self._stage(
            "fact_track_title",
            lambda: dimensional.fact_track_title(
                self.link_tracks_titles(), self.dim_artist(), self.dim_track(), self.dim_title()
            ),
        )

    def fact_track_title_name_lookup(self) -> DataFrame:
        """Not stored: its rows grow with the square of repeated track names, and no other stage reads them."""
        return dimensional.fact_track_title(
            self.link_tracks_titles(), self.dim_artist(), self.dim_track(), self.dim_title(), track_lookup="name"
        )

    # Stages whose inputs are all earlier waves; a wave's stages are independent.
    BUILD_WAVES = [
        ["clean_tracks", "clean_titles", "clean_ratings", "clean_people"],
        ["rated_titles"],
        ["credits"],
        ["first_tracks_exact", "prepared_candidates"],
        ["inclusion_matches", "fuzzy_matches", "dim_artist", "dim_genre", "dim_profession"],
        ["link_tracks_titles", "dim_track", "dim_title", "bridge_genre", "bridge_profession"],
        ["fact_track_title"],
        ["constraint_report"],
    ]

    def build_all(self, parallelism: int = 4) -> None:
        """Materialise every warehouse stage, independent stages at once.

        Each wave's stages are submitted from driver threads as concurrent
        Spark jobs, so small stages share the cluster instead of queueing.
        """
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for wave in self.BUILD_WAVES:
                for future in [pool.submit(getattr(self, name)) for name in wave]:
                    future.result()

    def tables(self) -> dict[str, DataFrame]:
        """The eight built warehouse tables, in load order (parents first)."""
        return {
            "dim_artist": self.dim_artist(),
            "dim_track": self.dim_track(),
            "dim_title": self.dim_title(),
            "dim_genre": self.dim_genre(),
            "dim_profession": self.dim_profession(),
            "bridge_genre": self.bridge_genre(),
            "bridge_profession": self.bridge_profession(),
            "fact_track_title": self.fact_track_title(),
        }

    def constraint_report(self) -> DataFrame:
        return self._stage("constraint_report", lambda: quality.constraint_report(self.tables()))


# -- publishing ----------------------------------------------------------------

def commit_version(spark: SparkSession, target: str, version: str, paths: Mapping[str, str]) -> None:
    """Make the written tables in ``paths`` the current ones at ``target``, all together by one append."""
    now = time.time()
    rows = [(version, name, path, now) for name, path in paths.items()]
    spark.createDataFrame(rows, WAREHOUSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_versions")


def current_paths(spark: SparkSession, target: str) -> dict[str, str] | None:
    """Where the tables lie that were last committed at ``target``, if any were."""
    try:
        manifest = spark.read.schema(WAREHOUSE_SCHEMA).parquet(f"{target}/_versions")
    except AnalysisException:
        return None
    latest = manifest.groupBy().agg(F.max_by("version", "committed_at").alias("v")).first()
    if latest is None or latest.v is None:
        return None
    return {r.table_name: r.path for r in manifest.where(F.col("version") == latest.v).collect()}


def current_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame] | None:
    """The eight tables of the latest committed warehouse version at ``target``."""
    paths = current_paths(spark, target)
    return paths and {name: spark.read.parquet(paths[name]) for name in quality.WAREHOUSE_TABLES}


def publish_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    table_paths: Mapping[str, str],
    report: DataFrame,
    target: str,
    version: str,
) -> DataFrame:
    """Commit the eight tables as the current warehouse if no check fails.

    All eight tables are committed by one manifest append, or none is. Other
    tables that ``table_paths`` names, such as the matches, go with them.
    Returns one row per table: rows built, violations and whether written.
    """
    per_table = report.groupBy("table_name").agg(F.sum("violations").alias("violations")).collect()
    violations = {r.table_name: int(r.violations) for r in per_table}
    ok = all(v == 0 for v in violations.values())
    if ok:
        commit_version(spark, target, version, table_paths)
    counts = None
    for name in quality.WAREHOUSE_TABLES:
        c = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(violations.get(name, 0)).cast("long").alias("violations"),
            F.lit(ok).alias("written"),
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
