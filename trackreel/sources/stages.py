"""Persisted stage outputs with completion marks.

A stage is written as Parquet into its own attempt folder under a shared
root, and only then recorded in an append-only manifest table.  A stage is
complete exactly when the manifest names it, so an interrupted write is
never read: it stays an unlisted attempt folder and the stage is rebuilt in
a fresh one.  Nothing is deleted or overwritten, so a rerun can never
destroy the output of another run.

The root lives in the shared folder the cluster names in
``spark.checkpoint.dir`` unless ``trackreel.workspace`` names another one.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Stage outputs are keyed by this version as well as the input. Raise it when a stage's result changes.
STAGE_FORMAT_VERSION = "3"

_MANIFEST_SCHEMA = "stage string, path string, written_at double, run_id string"

# The private folder chosen for a local session without a checkpoint folder;
# Spark appends a random sub-folder when it is registered, so the choice is
# remembered to keep one workspace per session.
_LOCAL_FOLDERS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name one in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a fresh private folder, since there every task
    runs on the same machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_FOLDERS.get(id(sc)) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="trackreel-checkpoints-")
        _LOCAL_FOLDERS[id(sc)] = configured
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    configured = spark.conf.get("trackreel.workspace", None)
    return (configured or f"{checkpoint_dir(spark)}/trackreel").rstrip("/")


def _files(spark: SparkSession, path: str) -> Iterator[str]:
    """Path, size and modification time of every file at or below ``path``, by a listing alone."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(where, True)
    while found.hasNext():
        file = found.next()
        yield f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times."""
    files = sorted(file for path in paths for file in _files(spark, path))
    return hashlib.sha256("\n".join([STAGE_FORMAT_VERSION, *files]).encode()).hexdigest()[:16]


class StageStore:
    """Write-once stage outputs under ``root`` with a completion manifest."""

    def __init__(self, spark: SparkSession, root: str, reuse: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reuse = reuse
        self.run_id = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        self._loaded: dict[str, DataFrame] = {}
        self._done: dict[str, str] | None = None
        # Stages may be built from several threads: a stage is built once
        # while other requesters wait, and manifest appends never overlap.
        self._lock = threading.Lock()
        self._stage_locks: dict[str, threading.Lock] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def completed(self, refresh: bool = False) -> dict[str, str]:
        """Latest completed output path of every recorded stage.

        The manifest is read once per store; stages written through this
        store are added as they complete.
        """
        with self._lock:
            if self._done is None or refresh:
                self._done = self._read_manifest()
            return dict(self._done)

    def _read_manifest(self) -> dict[str, str]:
        try:
            rows = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return {}
        latest = rows.groupBy("stage").agg(F.max_by("path", "written_at").alias("path"))
        return {r.stage: r.path for r in latest.collect()}

    def is_complete(self, name: str) -> bool:
        return name in self.completed()

    def _record(self, name: str, path: str) -> None:
        row = [(name, path, time.time(), self.run_id)]
        with self._lock:
            self.spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.manifest_path
            )
            if self._done is not None:
                self._done[name] = path

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's stored output, building and recording it if needed."""
        with self._lock:
            stage_lock = self._stage_locks.setdefault(name, threading.Lock())
        with stage_lock:
            if name in self._loaded:
                return self._loaded[name]
            done = self.completed() if self.reuse else {}
            if name in done:
                df = self.spark.read.parquet(done[name])
            else:
                df = self.write(name, build())
            self._loaded[name] = df
            return df

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new attempt of stage ``name`` and record it."""
        path = f"{self.root}/{name}/{self.run_id}"
        df.write.mode("errorifexists").parquet(path)
        self._record(name, path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._loaded[name] = out
        return out
