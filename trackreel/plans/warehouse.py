"""Warehouse refresh, resume after an interruption, and incremental merge.

* ``refresh`` builds the eight tables, validates them and publishes them
  together (or refuses and reports violations).
* ``resume_refresh`` reopens a run's stage folder: stages recorded as
  complete are read back, anything else is rebuilt in a fresh attempt.
* ``load_valid_rows`` publishes all rows that break no constraint and lists
  the others, where ``refresh`` would refuse the whole load.
* ``open_views`` opens the eight tables to SQL.
* ``MergedPipeline`` folds raw lines delivered after an earlier build into
  that build's cleaning state, so the resulting warehouse equals a full
  rebuild over all lines, surrogate keys included.  The cleaning reductions
  and the similarity scores are incremental: only texts that no earlier
  candidate paired are scored.  The joins and tables are rebuilt from the
  merged cleaned tables, because dense keys follow global orders that any
  new line may shift.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackreel.operators import cleaning, loading, quality
from trackreel.operators.dedup import best_per_key
from trackreel.plans.pipeline import Pipeline, publish_warehouse
from trackreel.sources import sinks


def refresh(pipeline: Pipeline, target: str | None = None) -> DataFrame:
    """Build, validate and publish the eight tables of ``pipeline``, together with the matches."""
    pipeline.build_all()
    tables = pipeline.tables()
    paths = pipeline.store.completed()
    return publish_warehouse(
        pipeline.spark,
        tables,
        {name: paths[name] for name in [*quality.WAREHOUSE_TABLES, "link_tracks_titles"]},
        pipeline.constraint_report(),
        target or f"{pipeline.root}/warehouse",
        pipeline.store.run_id,
    )


def resume_refresh(spark: SparkSession, data_dir: str, root: str, target: str | None = None) -> DataFrame:
    """Finish an interrupted refresh whose stages live under ``root``."""
    return refresh(Pipeline(spark, data_dir, root=root), target)


def load_valid_rows(pipeline: Pipeline, target: str | None = None) -> dict[str, DataFrame]:
    """Publish every row that keeps the constraints, and return the eight loaded tables.

    The stages ``judged_<table>`` hold all built rows with the constraint that each breaks, and
    ``set_aside`` lists those that aren't loaded. The constraints are checked again on what is
    loaded; all eight tables then replace the current ones together.
    """
    pipeline.build_all()
    built, loaded, judged = pipeline.tables(), {}, {}

    def load(name: str) -> tuple[str, DataFrame, DataFrame]:
        rows = pipeline.store.get(f"judged_{name}", lambda: loading.judge_rows(name, built[name], loaded))
        return name, rows, pipeline.store.get(f"loaded_{name}", lambda: loading.loadable(rows))

    with ThreadPoolExecutor(max_workers=4) as pool:
        for group in loading.LOAD_ORDER:
            for name, rows, valid in list(pool.map(load, group)):
                judged[name], loaded[name] = rows, valid
    pipeline.store.get("set_aside", lambda: loading.set_aside(judged))
    report = pipeline.store.get("loaded_constraint_report", lambda: quality.constraint_report(loaded))
    paths = pipeline.store.completed()
    written = publish_warehouse(
        pipeline.spark,
        loaded,
        {name: paths[f"loaded_{name}"] for name in quality.WAREHOUSE_TABLES},
        report,
        target or f"{pipeline.root}/warehouse",
        f"{pipeline.store.run_id}-valid",
    )
    if not written.select("written").first()[0]:
        raise RuntimeError("rows that should have been set aside still break constraints")
    return loaded


def open_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Make each table a view of the session under its own name, in the warehouse's load types.

    Views of the same names are replaced. Returns what the views show.
    """
    shown = {name: sinks.conform_table(name, table) for name, table in tables.items()}
    for name, table in shown.items():
        table.createOrReplaceTempView(name)
    return shown


def build_from_deliveries(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Write the eight tables from the four source files as delivered, and return them."""
    pipeline = Pipeline.for_deliveries(spark, paths)
    pipeline.build_all()
    return pipeline.tables()


class MergedPipeline(Pipeline):
    """A pipeline over an earlier build's lines plus later-delivered lines.

    ``new_raw`` holds only lines after the earlier build's cut-off.  The
    first line of an id wins, so a later line of an id the earlier build has
    seen (kept or rejected) changes nothing; tracks keep the best listing
    per key, a reduction that folds new lines into the old winners.
    """

    def __init__(self, spark: SparkSession, base: Pipeline, new_raw: Mapping[str, DataFrame], root: str):
        super().__init__(spark, root=root, raw=new_raw)
        self.base = base

    def known_scores(self) -> DataFrame:
        return self.base.title_scores()

    def _seen(self, source: str, key: str, cleaned: DataFrame) -> DataFrame:
        rejected = self.base.cleaning_rejects().where(F.col("source") == source).select(F.col("record_id").alias(key))
        return cleaned.select(key).unionByName(rejected).distinct()

    def _fold_first_line(self, name: str, source: str, key: str, clean) -> DataFrame:
        old = getattr(self.base, name)()
        unseen = self.raw[source].join(self._seen(source, key, old), key, "left_anti")
        return old.unionByName(clean(unseen))

    def clean_tracks(self) -> DataFrame:
        def build():
            both = self.base.clean_tracks().unionByName(cleaning.valid_tracks(self.raw["tracks"]))
            return best_per_key(both, ["track_name", "artist"], by="popularity").select(*cleaning.TRACK_COLUMNS)

        return self._stage("clean_tracks", build)

    def clean_titles(self) -> DataFrame:
        return self._stage(
            "clean_titles", lambda: self._fold_first_line("clean_titles", "titles", "tconst", cleaning.clean_titles)
        )

    def clean_ratings(self) -> DataFrame:
        return self._stage(
            "clean_ratings", lambda: self._fold_first_line("clean_ratings", "ratings", "tconst", cleaning.clean_ratings)
        )

    def clean_people(self) -> DataFrame:
        return self._stage(
            "clean_people", lambda: self._fold_first_line("clean_people", "people", "nconst", cleaning.clean_people)
        )

    def cleaning_rejects(self) -> DataFrame:
        raise NotImplementedError("the quarantine of a merged build is not kept")


def merge_new_lines(
    spark: SparkSession, base: Pipeline, new_raw: Mapping[str, DataFrame], root: str, target: str
) -> DataFrame:
    """Fold ``new_raw`` into ``base`` and publish the merged warehouse."""
    return refresh(MergedPipeline(spark, base, new_raw, root), target)
