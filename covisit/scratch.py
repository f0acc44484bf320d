"""Scratch tables on shared storage.

Intermediate results that are read more than once are materialized under `spark.checkpoint.dir`.
Unlike cached data, they survive executor loss, and Spark plans downstream joins from their
actual size instead of an estimate, so only small tables are broadcast.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from covisit.session import override_session_settings
from covisit.sources import filesystem

# Without this, Spark keeps a finished query's shuffle files until the next garbage collection.
_PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folders: dict[str, str] = {}
_folders_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(filesystem.qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="covisit-"))
    return sc.getCheckpointDir()


def _remove(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, own_path)
    fs.delete(hadoop_path, True)


def _remove_at_exit(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, own_path)
    fs.deleteOnExit(hadoop_path)


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's private scratch directory, which is deleted on exit."""
    with _folders_lock:
        checkpoint_dir = _get_checkpoint_folder(spark)
        if checkpoint_dir not in _folders:
            _folders[checkpoint_dir] = f"{checkpoint_dir}/covisit-{uuid.uuid4().hex}"
            filesystem.make_folder(spark, _folders[checkpoint_dir])
            _remove_at_exit(spark, _folders[checkpoint_dir])
        return _folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, deleted when the application or enclosing `scratch_scope` exits."""
    return f"{_step_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete this scope's scratch tables on exit, so they do not accumulate in multi-step jobs.

    Yields a `materialize`-like function for tables that must outlive the scope.
    """
    step_dir = new_scratch_path(spark, "step")
    results_dir = new_scratch_path(spark, "results")
    token = _step_folder.set(step_dir)
    try:
        yield lambda rows, purpose: _stored(rows, f"{results_dir}/{purpose}")
    finally:
        _step_folder.reset(token)
        _remove(spark, step_dir)


def materialize_and_clean_up(
    spark: SparkSession, purpose: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `step`, then delete its intermediate scratch tables and shuffle files."""
    with (
        scratch_scope(spark) as materialize_result,
        override_session_settings(spark, _PROMPT_SHUFFLE_CLEANUP),
    ):
        return materialize_result(step(), purpose)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    # Disable dictionary encoding so that on-disk size better reflects in-memory size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return that table."""
    return IterationState(purpose).advance(rows)


def materialize_measured(rows: DataFrame, purpose: str, *measures: Column) -> tuple:
    """Materialize `rows` and return `(table, *metrics)`, computing the `measures` aggregates during the write."""
    return write_with_metrics(IterationState(purpose).advance, rows, *measures)


def write_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, *measures: Column
) -> tuple:
    """Call `store(rows)` and return `(table, *metrics)`, observing the `measures` aggregates in the same pass."""
    observation = Observation()
    table = store(
        rows.observe(
            observation, *(measure.alias(f"m{i}") for i, measure in enumerate(measures))
        )
    )
    metrics = observation.get
    return table, *(metrics[f"m{i}"] for i in range(len(measures)))


class IterationState:
    """State of an iterative computation. Saving a new state frees the previous state's storage."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._path: str | None = None
        self._cached: RDD | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and return it; the previous state cannot be read afterwards."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, self._purpose)
        state = _stored(rows, path)
        self._supersede(spark, path)
        return state

    def checkpoint[T](
        self, spark: SparkSession, state: RDD, action: Callable[[], T]
    ) -> T:
        """Checkpoint an RDD as the next state, preserving its partitioning. Return the result of its first `action`."""
        _get_application_folder(spark)
        state.checkpoint()
        try:
            result = self.cache(state, action)
        finally:
            self.release()
        path = state.getCheckpointFile()
        _remove_at_exit(spark, path)
        self._supersede(spark, path)
        return result

    def cache[T](self, state: RDD, action: Callable[[], T]) -> T:
        """Like `checkpoint`, but persist on the executors. Lost partitions are recomputed from the last checkpoint."""
        state.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return action()
        finally:
            self.release()
            self._cached = state

    def release(self) -> None:
        """Unpersist the cached state, if any."""
        cached, self._cached = self._cached, None
        if cached is not None:
            cached.unpersist()

    def _supersede(self, spark: SparkSession, path: str) -> None:
        previous_path, self._path = self._path, path
        if previous_path:
            _remove(spark, previous_path)
