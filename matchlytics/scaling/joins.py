"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from matchlytics.scaling.groups import get_iteration_partition_count
from matchlytics.session import max_group_rows
from matchlytics.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000

_MAX_RANGES = 64
# Keys this close together share a Parquet page, so there is nothing to skip between them.
_PAGE_KEYS = 20_000

_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if the row count bound ``at_most`` is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffled hash join with ``df``, the smaller table, as the build side.

    In a loop, a broadcast would collect the table to the driver on every iteration.
    """
    return df.hint("shuffle_hash")


@contextmanager
def held_by(df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Temporarily cache ``df`` partitioned by ``keys``, so joins on them shuffle only the other side."""
    cached_df = df.repartition(get_iteration_partition_count(df), *keys).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily prefer shuffled hash joins to sort-merge when one side's partitions are small.

    An existing session setting is left unchanged.
    """
    if spark.conf.get(_HASH_JOIN_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_HASH_JOIN_BYTES, spark.conf.get(_PARTITION_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_BYTES)


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the keys that occur in ``keys_df``.

    When ``keys_df`` is small this is a plain scan, whereas a direct outer or anti join would
    shuffle the whole table. If the first key is an integer, its ranges in ``keys_df`` are pushed
    down to the scan, which skips most of a table sorted by that key.
    """
    if isinstance(keys_df.schema[on[0]].dataType, IntegralType):
        table = table.filter(
            _build_range_predicate(on[0], _key_ranges(keys_df.select(on[0]).dropna()))
        )
    return table.join(keys_df.select(*on).distinct(), list(on), "semi")


def _key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return at most ``_MAX_RANGES`` ranges that cover the values of a single column."""
    key = keys_df[0]
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    if max_key - min_key < _PAGE_KEYS:
        return [(min_key, max_key)]
    shift_bits = ((max_key - min_key) // (_MAX_RANGES - 1)).bit_length()
    ranges = keys_df.groupBy(F.shiftright(key.cast("long"), shift_bits)).agg(
        F.min(key), F.max(key)
    )
    return sorted(row[1:] for row in ranges.collect())


def _build_range_predicate(name: str, ranges: Sequence[tuple[int, int]]) -> str:
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_build_range_predicate(name, ranges[:mid])} OR {_build_range_predicate(name, ranges[mid:])})"
    return (
        "(`{0}` >= {1} AND `{0}` <= {2})".format(name, *ranges[0])
        if ranges
        else "false"
    )


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to an aggregate with one row per key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle,
    which an aggregate on the join keys does not. Rebalancing adds that shuffle and also exposes
    the aggregate's actual size, so that a small one is broadcast instead.
    """
    return df.join(table.hint("rebalance"), list(on), how)


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    uses: str,
    scatter: Sequence[str],
    at_most: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``table``, salting hot keys to spread them across tasks.

    The table's ``uses`` column holds each key's row count in ``df``. The table is broadcast if its
    row count bound ``at_most`` is small enough. Otherwise rows with a hot key are salted by a hash
    of their ``scatter`` columns, and the table's rows for that key are replicated once per salt
    value. The join is null-safe.
    """
    right_keys = {name: f"_{name}" for name in on}
    join_condition = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in right_keys.items()
    ]
    table = table.withColumnsRenamed(right_keys)
    if at_most <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), join_condition, how).drop(
            *right_keys.values()
        )

    n_salts = F.ceil(F.col(uses) / max_group_rows(df.sparkSession))
    hot_keys = (
        table.filter(n_salts > 1)
        .select(*right_keys.values(), n_salts.alias("_lanes"))
        .distinct()
    )
    hot_keys = materialize(hot_keys)
    salt = F.pmod(F.xxhash64(*scatter), F.coalesce("_lanes", F.lit(1)))
    # If there are too many hot keys to broadcast, adaptive execution handles this join's skew.
    salted_df = df.join(
        broadcast_if_small(hot_keys, hot_keys.count()), join_condition, "left"
    )
    salted_df = salted_df.withColumn("_lane", salt).drop(*hot_keys.columns)
    replicated_df = table.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted_df.join(
        replicated_df, [*join_condition, F.col("_lane") == F.col("_copy")], how
    )
    return joined.drop(*right_keys.values(), "_lane", "_copy")
