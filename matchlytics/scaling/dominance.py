"""Weighted dominance sums: per row, the total weight of its group's earlier, greater-valued rows.

This supports point-in-time ranking without a self-join.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.scaling.groups import SEGMENT, SEQUENCE, split_into_segments
from matchlytics.session import max_group_rows


def weight_above(
    df: DataFrame, keys: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Add ``above``: the sum of ``weight`` over rows with earlier ``time`` and greater ``value``.

    The ``identity`` columns break ties between a group's rows with equal time and value.

    Groups are range-partitioned into value bands and time segments, each sized for one task. Rows
    in the same band are summed in that band's task. Rows in higher bands are summed in the
    segment's task, where one carry-over row per band holds the total of all earlier segments.
    """
    limit = max_group_rows(df.sparkSession)
    banded, _ = split_into_segments(df, [*keys, "value", "time", *identity], limit)
    banded = banded.withColumnRenamed(SEGMENT, "_band").drop(SEQUENCE)
    segmented, _ = split_into_segments(
        banded, [*keys, "time", "value", *identity], limit
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(SEGMENT)
    last_segments = segmented.groupBy(*keys).agg(F.max(SEGMENT).alias("_last"))
    carryover_rows = (
        segmented.groupBy(*keys, "_band", SEGMENT)
        .agg(F.sum("weight").alias("weight"))
        .join(last_segments, list(keys))
        .withColumn("_until", F.coalesce(F.lead(SEGMENT).over(band_window), "_last"))
        .withColumn("weight", F.sum("weight").over(band_window))
        .filter(F.col(SEGMENT) < F.col("_until"))
        .withColumn(SEGMENT, F.explode(F.sequence(F.col(SEGMENT) + 1, "_until")))
        .select(*keys, "_band", SEGMENT, "weight", F.lit(-1).alias(SEQUENCE))
    )
    band_sums = _count_within(
        segmented.selectExpr("*", "0L AS above"), [*keys, "_band"], "time", "value"
    )
    with_carryover = band_sums.unionByName(carryover_rows, allowMissingColumns=True)
    totals = _count_within(with_carryover, [*keys, SEGMENT], SEQUENCE, "_band")
    return totals.filter(F.col(SEQUENCE) >= 0).select(*df.columns, "above")


def _count_within(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    def accumulate_weights(group: pa.Table) -> pa.Table:
        sums = sum_preceding_greater_weights(
            *(group[name].to_numpy() for name in (time_col, value_col, "weight"))
        )
        above = pa.array(group["above"].to_numpy() + sums)
        return group.set_column(group.schema.get_field_index("above"), "above", above)

    df = df.fillna({"above": 0})
    return df.groupBy(*keys).applyInArrow(accumulate_weights, df.schema.toNullable())


def sum_preceding_greater_weights(
    times: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``weight_above`` in memory for the rows of one task, in O(n log n).

    At the most significant bit where two values differ, the greater has a 1 and the lesser a 0.
    Each pass handles the pairs that first differ at one bit; a stable sort on that bit keeps
    rows with the same bit prefix adjacent and in time order.
    """
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int32)
    # Break time ties by ascending value so that rows with equal times never count each other.
    order = np.lexsort((ranks, times))
    ranks, weights, sums = ranks[order], weights[order], np.zeros(len(order), np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit & 1).astype(bool)
        masked_weights = weights * is_set
        prefix_sums = np.cumsum(masked_weights) - masked_weights
        starts = np.flatnonzero(np.diff(ranks >> (bit + 1), prepend=-1))
        sums += ~is_set * (
            prefix_sums
            - np.repeat(prefix_sums[starts], np.diff(starts, append=len(ranks)))
        )
        permutation = np.argsort(is_set, kind="stable")
        ranks, weights, order, sums = (
            a[permutation] for a in (ranks, weights, order, sums)
        )
    return sums[np.argsort(order)]
