"""Helpers for the Spark session, its shared working directory, and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelgrade.errors import StorageError
from panelgrade.sources.documents import resolve_hadoop_path
from panelgrade.sources.inputs import read_parquet

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Training runs thousands of short Spark jobs and small queries; these settings cut their overhead.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


@contextmanager
def job_session(name: str) -> Iterator[SparkSession]:
    """Open a session for one job, then delete the job's scratch directories and stop the session.

    If a session is already active, it is reused and left running.
    """
    active = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)
    with (
        nullcontext(active) if active else builder.getOrCreate() as spark,
        scratch_space(spark),
    ):
        yield spark


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``make_work_path`` allocated in this context."""
    work_dirs: list[str] = []
    token = _scratch_dirs.set(work_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for work_dir in work_dirs:
            fs, path = resolve_hadoop_path(spark, work_dir)
            fs.delete(path, True)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure a checkpoint directory is set.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="panelgrade-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a directory name that sorts chronologically and is unique across runs."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory; see ``scratch_space`` for cleanup."""
    work_dir = f"{ensure_shared_dir(spark)}/{make_unique_name(prefix)}"
    _scratch_dirs.get([]).append(work_dir)
    return work_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and row order."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Prefer this to ``materialize`` for large, wide DataFrames: it uses a third of the storage and
    supports column pruning.
    """
    staging_dir = make_work_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir)
    return read_parquet(rows.sparkSession, rows.schema, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Spark recomputes lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    parallelism: int,
) -> list[Result]:
    """Run a Spark action per item, ``parallelism`` at a time, and return the results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too. The
    first failure is raised, and actions that have not started by then are cancelled.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
