"""Skew-tolerant ordered window functions that spread oversized groups across tasks.

Normal-sized groups use a plain window. Larger groups are numbered by a distributed sort and then
processed in blocks of consecutive rows, carrying over any state needed from earlier blocks. Both
paths give the same results. See ``apply_by_group_size`` for ``at_most``. Keys and ``rank_by``
must not be null, and ``order`` must have no ties.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.scaling.groups import (
    SEGMENT,
    SEQUENCE,
    apply_by_group_size,
    split_into_segments,
)
from matchlytics.scaling.joins import lookup
from matchlytics.session import max_group_rows
from matchlytics.sources.scratch import materialize

Order = Sequence[Column | str]

_POSITION = "_position"
_BLOCK = "_block"
_BLOCKS_PER_TASK = 16


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int = 1,
    output_col: str | None = None,
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1 in ``output_col`` if it is given.

    Spark trims every input partition to ``n`` rows per key before the shuffle, so this needs no
    special handling of hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(_POSITION, row_number).filter(F.col(_POSITION) <= n)
    return (
        top_df.withColumnRenamed(_POSITION, output_col)
        if output_col
        else top_df.drop(_POSITION)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, Order],
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within the group, as a long, for each named order in ``orders``."""

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        for name, order in orders.items():
            window = Window.partitionBy(*keys).orderBy(*order)
            groups_df = groups_df.withColumn(
                name, F.row_number().over(window).cast("long")
            )
        return groups_df

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        for name, order in orders.items():
            groups_df = _with_positions(groups_df, keys, order).withColumnRenamed(
                _POSITION, name
            )
        return groups_df

    return apply_by_group_size(
        df, keys, process_small_groups, process_large_groups, at_most=at_most
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    exprs: Mapping[str, Column],
    at_most: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum within the group for each named, non-null expression."""

    def build_running_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(name).over(frame) for name in exprs}

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return groups_df.withColumns(exprs).withColumns(build_running_sums(window))

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        block_keys = [*keys, _BLOCK]
        groups_df = _with_positions(groups_df, keys, order).withColumns(
            {_BLOCK: _block_id(groups_df), **exprs}
        )
        cumulative = build_running_sums(Window.partitionBy(*keys).orderBy(_BLOCK))
        block_offsets = (
            groups_df.groupBy(*block_keys)
            .agg(*(F.sum(name).alias(name) for name in exprs))
            .select(
                *block_keys,
                F.struct(*((cumulative[n] - F.col(n)).alias(n) for n in exprs)),
            )
            .toDF(*block_keys, "_carried")
        )
        local_sums = build_running_sums(
            Window.partitionBy(*block_keys).orderBy(_POSITION)
        )
        sums = {name: local_sums[name] + F.col("_carried")[name] for name in exprs}
        return (
            groups_df.join(block_offsets, block_keys)
            .withColumns(sums)
            .drop(_POSITION, _BLOCK, "_carried")
        )

    return apply_by_group_size(
        df, keys, process_small_groups, process_large_groups, at_most=at_most
    )


def ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[Column],
    output_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Rank each group's rows from 1 by descending ``rank_by``; ties share a rank and leave gaps."""
    sort_cols = {f"_merit{index}": value for index, value in enumerate(rank_by)}
    descending_order = [F.desc(name) for name in sort_cols]

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*descending_order)
        return groups_df.withColumn(output_col, F.rank().over(window).cast("long"))

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        tie_counts = materialize(groups_df.groupBy(*keys, *sort_cols).count())
        ranks_df = with_running_sums(
            tie_counts, keys, descending_order, {output_col: F.col("count")}
        )
        ranks_df = ranks_df.withColumn(
            output_col, F.col(output_col) - F.col("count") + 1
        ).drop("count")
        return lookup(groups_df, ranks_df, [*keys, *sort_cols])

    return apply_by_group_size(
        df.withColumns(sort_cols),
        keys,
        process_small_groups,
        process_large_groups,
        at_most=at_most,
    ).drop(*sort_cols)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    at_most: int | None = None,
) -> DataFrame:
    """Add ``build_columns(window)``: expressions that look at most ``max_lookback`` rows back."""

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order))
        )

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        # Replicate each block's last rows into the next block so its window frames are complete.
        source_block = _block_id(groups_df)
        return (
            _with_positions(groups_df, keys, order)
            .withColumn(
                _BLOCK,
                F.explode(
                    F.sequence(source_block, _block_id(groups_df, ahead=max_lookback))
                ),
            )
            .withColumns(
                build_columns(Window.partitionBy(*keys, _BLOCK).orderBy(_POSITION))
            )
            .filter(F.col(_BLOCK) == source_block)
            .drop(_POSITION, _BLOCK)
        )

    return apply_by_group_size(
        df, keys, process_small_groups, process_large_groups, at_most=at_most
    )


def _with_positions(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Number rows by their position in a sorted segment plus the sizes of earlier segments."""
    spark = df.sparkSession
    segments, _ = split_into_segments(
        df,
        [*keys, *order],
        max_group_rows(spark),
        spark.sparkContext.defaultParallelism,
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(SEGMENT))
    offsets = (
        segments.groupBy(*keys, SEGMENT)
        .agg(F.count("*").alias("_rows"), F.max(SEQUENCE).alias("_last"))
        .select(*keys, SEGMENT, (cumulative_rows - F.col("_last")).alias("_offset"))
    )
    return (
        segments.join(materialize(offsets), [*keys, SEGMENT])
        .withColumn(_POSITION, F.col(SEQUENCE) + F.col("_offset"))
        .drop(SEGMENT, SEQUENCE, "_offset")
    )


def _block_id(df: DataFrame, ahead: int = 0) -> Column:
    """Return the block id of the row ``ahead`` positions after the current row."""
    block_size = max(1, max_group_rows(df.sparkSession) // _BLOCKS_PER_TASK)
    return F.expr(f"({_POSITION} + {ahead}) div {block_size}")
