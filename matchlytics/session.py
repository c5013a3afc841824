"""Spark session setup for command-line runs, and library configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.matchlytics.maxGroupRows"
MAX_SOLVER_ROWS = "spark.matchlytics.maxSolverRows"
MAX_REPLAY_ROWS = "spark.matchlytics.maxReplayRows"

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one given to spark-submit."""
    settings = {**_SESSION_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName("matchlytics").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the number of cores in local mode."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key a task may sort for a window; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def max_solver_rows(spark: SparkSession) -> int:
    """Return the maximum rows per pool a task may load into arrays; larger pools use joins."""
    return int(spark.conf.get(MAX_SOLVER_ROWS, "1000000"))


def max_replay_rows(spark: SparkSession) -> int:
    """Return the maximum matches per pool a task may stream through the Elo update."""
    return int(spark.conf.get(MAX_REPLAY_ROWS, "2000000"))
