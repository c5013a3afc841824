"""Group sizing and partitioning helpers for handling data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.session import max_group_rows, shuffle_partitions
from matchlytics.sources.scratch import materialize

SEGMENT = "_segment"
SEQUENCE = "_sequence"

_MAX_LISTED_KEYS = 10_000
_ROWS_PER_TASK = 1_000_000


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    sizes = df.groupBy(*keys).count().select("count")
    largest = sizes.orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    An explicit partition count stops adaptive execution from coalescing partitions by byte size.
    Pass the step's expected output size as ``n_rows`` to keep each partition's output task-sized.
    """
    min_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    return df.repartition(
        max(shuffle_partitions(df.sparkSession), min_partitions), *keys
    )


def get_iteration_partition_count(df: DataFrame) -> int:
    """Return the partition count for a table that is read in a loop.

    The count is capped at the number of cores unless the table's size requires more, because
    every task adds driver overhead on every iteration, however few rows it has.
    """
    spark = df.sparkSession
    parallelism = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(parallelism, math.ceil(df.count() / _ROWS_PER_TASK))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    direct: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
    *,
    at_most: int | None = None,
    limit: int | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Apply ``direct`` to groups of up to ``limit`` rows and ``split`` to larger groups.

    Both must produce the same result. Group sizes come from a count over ``df``, which is cheap
    for a plain scan. If ``df`` is expensive, pass ``at_most``, an upper bound on group size taken
    from its source: the count is skipped if the bound is within the limit, and otherwise ``df``
    is materialized so it is computed only once. With ``weight``, a group's size is the sum of
    its row weights.
    """
    spark = df.sparkSession
    limit = limit or max_group_rows(spark)
    if at_most is not None:
        if at_most <= limit:
            return direct(df)
        df = materialize(df)

    sizes = df.groupBy(*keys).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("count")
    )
    oversized = sizes.filter(F.col("count") > limit).select(*keys)
    hot_keys = oversized.take(_MAX_LISTED_KEYS + 1)
    if not hot_keys:
        return direct(df)
    if len(hot_keys) > _MAX_LISTED_KEYS:
        return split(df)
    if len(keys) == 1 and all(isinstance(key, int) for (key,) in hot_keys):
        # Unlike a join, a filter is pushed down to the scan and has negligible per-row cost.
        is_hot = F.col(keys[0]).isin([key for (key,) in hot_keys])
        return direct(df.filter(~is_hot | F.isnull(keys[0]))).unionByName(
            split(df.filter(is_hot))
        )
    hot_keys_df = F.broadcast(spark.createDataFrame(hot_keys, oversized.schema))
    join_condition = [df[key].eqNullSafe(hot_keys_df[key]) for key in keys]
    return direct(df.join(hot_keys_df, join_condition, "anti")).unionByName(
        split(df.join(hot_keys_df, join_condition, "semi"))
    )


def split_into_segments(
    df: DataFrame,
    order: Sequence[Column | str],
    rows_per_segment: int,
    min_segments: int = 1,
) -> tuple[DataFrame, int]:
    """Range-partition rows by a total order; return the result and the number of segments.

    ``SEGMENT`` is the partition id, and ``SEQUENCE`` increases by one per row within a segment.
    The result is materialized because range boundaries are sampled and must be stable across reads.
    """
    n_segments = max(min_segments, math.ceil(df.count() / rows_per_segment))
    sorted_df = df.repartitionByRange(n_segments, *order).sortWithinPartitions(*order)
    id_columns = {
        SEGMENT: F.spark_partition_id(),
        SEQUENCE: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns)), n_segments
