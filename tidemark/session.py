"""Spark session setup for the CLI, and the shared folder where jobs materialize intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Deletes a query's shuffle files when it finishes, rather than at a later garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_cleanup_writes: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a builder with the job configuration. The master, memory and shared folder are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("tidemark")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(SHUFFLE_CLEANUP_SETTING, "true")
        # A sync runs many small queries, which can reuse generated code if it is cached and not isolated per session.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Capturing the Python call site of every column expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, so that they affect no other query."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    On a cluster, it must be set in `spark.checkpoint.dir`. Only local mode may leave it unset,
    in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tidemark/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for planning later joins.
    """
    return _write_and_reread(rows, new_shared_path(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Tables are written to a new subfolder of the shared folder. Use `materialize` for results that outlive the block.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        if self._tables:
            Storage(self._spark, self._folder).remove(self._folder)

    @cached_property
    def _folder(self) -> str:
        return new_shared_path(self._spark, self._purpose)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is only readable within the `with` block."""
        self._tables += 1
        return _write_and_reread(rows, f"{self._folder}/{self._tables}")


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so that shuffle files do not accumulate on disk across steps.

    A session that sets the option explicitly, as `session_builder` does, is left unchanged. Otherwise the option
    stays enabled only until the last concurrent write finishes.
    """
    with _shuffle_cleanup_lock:
        owns_setting = (
            spark in _active_cleanup_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _active_cleanup_writes[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _shuffle_cleanup_lock:
                _active_cleanup_writes[spark] -= 1
                if not _active_cleanup_writes[spark]:
                    del _active_cleanup_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
