"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing to Parquet truncates lineage. A materialized table survives executor loss, allows column
pruning downstream, and gives the planner accurate size statistics. Each application uses its own
new folder. A table is deleted when its enclosing ``scratch_scope`` ends or, outside any scope, when
the application exits.
"""

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchlytics.session import is_local
from matchlytics.sources.folders import get_fs_and_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_ID = uuid.uuid4().hex
_created_folders: set[str] = set()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlytics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder."""
    run_folder = f"{get_checkpoint_dir(spark)}/matchlytics-{_RUN_ID}"
    if run_folder not in _created_folders:
        fs, hadoop_path = get_fs_and_path(spark, run_folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _created_folders.add(run_folder)
    folder = f"{run_folder}/{label}-{uuid.uuid4().hex}"
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    Within the block, Spark also deletes each action's shuffle files as soon as the action finishes,
    instead of waiting for garbage collection.
    """
    scoped_folders: list[str] = []
    token = _scope.set(scoped_folders)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        _scope.reset(token)
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        for folder in scoped_folders:
            _delete_scratch_folder(spark, folder)


def _write_and_reopen(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return _write_and_reopen(df, new_scratch_path(df.sparkSession, "table"))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reopen(compute(), folder)


class LoopState:
    """Checkpoints each iteration of a job, retaining only the two latest tables on disk."""

    def __init__(self) -> None:
        self._written: deque[str] = deque()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the table from two calls ago, making it unreadable."""
        self._written.append(new_scratch_path(df.sparkSession, "pass"))
        materialized_df = _write_and_reopen(df, self._written[-1])
        if len(self._written) > 2:
            _delete_scratch_folder(df.sparkSession, self._written.popleft())
        return materialized_df
