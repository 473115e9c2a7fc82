"""Continuous cleaning and linkage of arriving track listings.

A Structured Streaming aggregation keeps, per (track_name, artist), the
winning listing so far (greatest popularity, null losing, earliest line on
ties) in checkpointed state, and emits the keys whose winner changed in
``update`` mode.  ``foreachBatch`` then appends to three logs under one
root:

* ``tracks``: winners as they change; the current cleaned table is the
  best row per key over the log.
* ``matches``: the matches of each new winner against the static catalogue
  (credits), tagged with the winner's line.  A match is current only while
  its listing is still the winner of its key, so replaced listings have
  their matches withdrawn without deleting anything.
* ``counts``: per person name touched by a batch, its current match
  counts; the latest row per name is current and zero counts disappear.

The logs are partitioned by micro-batch, so a batch reads back only its
own rows.

Every log write is an append and every reduction is idempotent, so a batch
replayed after a restart neither loses nor doubles rows.  The final state
after the whole table has arrived equals the batch jobs, whatever the split
into micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackreel.operators import cleaning, linkage
from trackreel.operators.dedup import best_per_key
from trackreel.sources.raw import TRACKS_SCHEMA

TRACK_KEY = ["track_name", "artist"]

#: Keeps the winners on disk; Spark's default holds all of them in the memory of the executors.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_MATCH_LOG_COLUMNS = ["track_name", "artist", "track_line", *linkage.LINK_COLUMNS[1:]]
_COUNT_COLUMNS = ["primaryName", "matches", "distinct_titles", "inclusion_matches"]


def _winner_rank():
    return F.struct(
        F.col("popularity").isNotNull().alias("r0"),
        F.coalesce(F.col("popularity"), F.lit(0)).alias("r1"),
        (-F.col("src_line")).alias("r2"),
    )


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class TrackStream:
    """Streaming job over a folder of arriving track files."""

    def __init__(self, spark: SparkSession, source: str, credit_rows: DataFrame, root: str):
        self.spark = spark
        self.source = source
        self.credits = credit_rows
        self.root = root.rstrip("/")

    # -- log locations ----------------------------------------------------
    @property
    def tracks_log(self) -> str:
        return f"{self.root}/tracks"

    @property
    def matches_log(self) -> str:
        return f"{self.root}/matches"

    @property
    def counts_log(self) -> str:
        return f"{self.root}/counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    # -- current views ------------------------------------------------------
    def current_tracks(self) -> DataFrame:
        """The cleaned tracks after everything that has arrived."""
        log = _read_log(self.spark, self.tracks_log, self._track_schema())
        return best_per_key(log.drop("batch_id"), TRACK_KEY, by="popularity").select(*cleaning.TRACK_COLUMNS)

    def _current_match_rows(self) -> DataFrame:
        log = _read_log(self.spark, self.matches_log, self._match_schema())
        winners = self.current_tracks().select(*TRACK_KEY, F.col("src_line").alias("track_line"))
        return log.join(winners, [*TRACK_KEY, "track_line"], "left_semi").select(*_MATCH_LOG_COLUMNS).distinct()

    def current_matches(self) -> DataFrame:
        """The matches table of the current cleaned tracks."""
        return self._current_match_rows().select(*linkage.LINK_COLUMNS).distinct()

    def _current_matches_of(self, names: DataFrame) -> DataFrame:
        """Current matches of the given person names only: the logs are
        narrowed to those names' rows and their listings' keys before any
        reduction, so a batch shuffles what it touched, not whole logs."""
        rows = _read_log(self.spark, self.matches_log, self._match_schema()).join(names, "primaryName", "left_semi")
        keys = rows.select(*TRACK_KEY).distinct()
        listings = _read_log(self.spark, self.tracks_log, self._track_schema()).join(keys, TRACK_KEY, "left_semi")
        winners = best_per_key(listings.drop("batch_id"), TRACK_KEY, by="popularity").select(
            *TRACK_KEY, F.col("src_line").alias("track_line")
        )
        return rows.join(winners, [*TRACK_KEY, "track_line"], "left_semi").select(*linkage.LINK_COLUMNS).distinct()

    def current_counts(self) -> DataFrame:
        """Latest counts per person name; names at zero are gone."""
        log = _read_log(self.spark, self.counts_log, self._count_schema())
        latest = log.groupBy("primaryName").agg(F.max_by(F.struct(*_COUNT_COLUMNS[1:]), "batch_id").alias("c"))
        return latest.select("primaryName", "c.*").where(F.col("matches") > 0)

    # -- schemas -----------------------------------------------------------
    def _track_schema(self):
        return cleaning.valid_tracks(self.spark.createDataFrame([], TRACKS_SCHEMA)).withColumn(
            "batch_id", F.lit(0).cast("long")
        ).schema

    def _match_schema(self):
        empty = self.spark.createDataFrame([], TRACKS_SCHEMA)
        candidates = linkage.link_candidates(cleaning.valid_tracks(empty), self.credits)
        return self._link_rows(candidates).withColumn("batch_id", F.lit(0).cast("long")).schema

    def _count_schema(self):
        return "primaryName string, matches long, distinct_titles long, inclusion_matches long, batch_id long"

    # -- per-batch work ------------------------------------------------------
    def _link_rows(self, cands: DataFrame) -> DataFrame:
        """Match rows of candidate pairs of tracks and the catalogue, keyed by listing."""
        inc = linkage.inclusion_matches(cands)
        fuzzy_only = linkage.fuzzy_only_matches(linkage.fuzzy_matches(cands), inc)
        both = inc.select(*linkage.MATCH_COLUMNS).unionByName(fuzzy_only.select(*linkage.MATCH_COLUMNS))
        required = ["release_date", "startYear", "track_name", "primaryName", "tconst", "averageRating", "numVotes"]
        return both.dropna(subset=required).select(*_MATCH_LOG_COLUMNS)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        winners = batch.select("w.*").withColumn("batch_id", F.lit(batch_id).cast("long"))
        winners.write.mode("append").partitionBy("batch_id").parquet(self.tracks_log)
        tracks = self.spark.read.schema(self._track_schema()).parquet(
            f"{self.tracks_log}/batch_id={batch_id}"
        )
        previous = _read_log(self.spark, self.matches_log, self._match_schema()).join(
            tracks.select(*TRACK_KEY), TRACK_KEY, "left_semi"
        )
        candidates = linkage.prepared_candidates(tracks, self.credits).checkpoint()
        new_rows = self._link_rows(candidates).withColumn("batch_id", F.lit(batch_id).cast("long"))
        new_rows.write.mode("append").partitionBy("batch_id").parquet(self.matches_log)
        touched = (
            previous.select("primaryName")
            .unionByName(
                self.spark.read.schema(self._match_schema()).parquet(f"{self.matches_log}/batch_id={batch_id}")
                .select("primaryName")
            )
            .distinct()
            .checkpoint()
        )
        current = self._current_matches_of(touched)
        counts = current.groupBy("primaryName").agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_distinct("tconst").alias("distinct_titles"),
            F.count_if(F.col("fuzzy_score").isNull()).alias("inclusion_matches"),
        )
        touched.join(counts, "primaryName", "left").fillna(0, _COUNT_COLUMNS[1:]).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "append"
        ).partitionBy("batch_id").parquet(self.counts_log)

    def run(self, max_files_per_trigger: int = 1) -> None:
        """Process every file that has arrived, then stop (restartable)."""
        stream = (
            self.spark.readStream.schema(TRACKS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(self.source)
        )
        payload = cleaning.valid_tracks(stream)
        best = payload.groupBy(*TRACK_KEY).agg(
            F.max(F.struct(_winner_rank().alias("rank"), F.struct(*[F.col(c) for c in cleaning.TRACK_COLUMNS]).alias("row"))).alias("_best")
        ).select(F.col("_best.row").alias("w"))
        before = self.spark.conf.get(_STATE_STORE_SETTING)
        self.spark.conf.set(_STATE_STORE_SETTING, _STATE_STORE)
        try:
            query = (
                best.writeStream.outputMode("update")
                .foreachBatch(self._process)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            self.spark.conf.set(_STATE_STORE_SETTING, before)
        query.awaitTermination()
