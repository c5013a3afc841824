"""Distributed suffix array and longest common prefix (LCP) array using only DataFrame operations.

The input holds many symbol sequences, with one row per symbol:

- ``at``: the symbol's position. Positions are consecutive within a sequence and globally unique.
- ``symbol``: a non-negative number.
- ``rest``: the suffix length, i.e. the number of symbols from here to the end of the sequence.
- ``size``: the length of the whole sequence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.scaling.groups import SEGMENT, SEQUENCE, split_into_segments
from matchlytics.scaling.joins import broadcast_if_small
from matchlytics.session import max_group_rows
from matchlytics.sources.scratch import materialize

_END_SENTINEL = -1


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix array from a materialized table of symbols.

    ``place`` increases in suffix order, and ``block`` partitions the array into numbered ranges of
    bounded size. ``before`` is the position of the preceding suffix, and ``lcp`` is the length of
    their longest common prefix.
    """
    spark = symbols.sparkSession
    suffixes, n_blocks = split_into_segments(
        _prefix_ranks(symbols),
        ["ranks", "at"],
        max_group_rows(spark),
        spark.sparkContext.defaultParallelism,
    )
    suffixes = suffixes.withColumnsRenamed({SEGMENT: "block", SEQUENCE: "place"})
    bounds = materialize(_lcp_bounds(suffixes, n_blocks))
    known_lcp = bounds.filter(F.col("low") == F.col("high")).withColumn(
        "lcp", F.col("low")
    )
    measured_lcp = _measure_lcp(bounds.filter(F.col("low") < F.col("high")), symbols)
    columns = ["block", "place", "at", "before", "lcp"]
    return materialize(known_lcp.select(columns).union(measured_lcp.select(columns)))


def lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Label each suffix array row with its LCP ``interval`` at the row's ``depth``.

    An interval is a maximal range of suffixes that share their first ``depth`` symbols, identified
    by its first ``place``. If the input has a suffix at some depth, it must include that suffix's
    whole interval at that depth.
    """
    interval_start = F.max(F.when(F.col("lcp") < F.col("depth"), F.col("place")))
    block_window = Window.partitionBy("depth").orderBy("block")
    previous_starts = (
        suffixes.groupBy("block", "depth")
        .agg(interval_start.alias("last"))
        .select(
            "block",
            "depth",
            F.max("last")
            .over(block_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("carried"),
        )
    )
    start_in_block = interval_start.over(
        Window.partitionBy("block", "depth").orderBy("place")
    )
    joined = suffixes.join(previous_starts, ["block", "depth"])
    return joined.withColumn("interval", F.coalesce(start_in_block, "carried")).drop(
        "carried"
    )


def ranked(distinct_df: DataFrame, rank_col: str) -> DataFrame:
    """Assign increasing, non-consecutive ranks to distinct rows using a distributed sort."""
    return distinct_df.orderBy(*distinct_df.columns).withColumn(
        rank_col, F.monotonically_increasing_id()
    )


def _prefix_ranks(symbols: DataFrame) -> DataFrame:
    """Rank each suffix's first 1, 2, 4, ... symbols by prefix doubling (Manber & Myers, 1993).

    Each round ranks the distinct pairs of a suffix's rank and the rank ``prefix_len`` symbols
    ahead, so a very frequent substring costs only one row in the sort. A sequence is excluded from
    further rounds once ``prefix_len`` reaches its length.
    """

    def materialize_round(df: DataFrame, prefix_len: int) -> DataFrame:
        sequence_window = Window.partitionBy(F.col("at") + F.col("rest")).orderBy("at")
        next_rank = F.lead("rank", prefix_len, _END_SENTINEL).over(sequence_window)
        return materialize(df.withColumn("ahead", next_rank))

    max_length, prefix_len = symbols.agg(F.max("size")).first()[0] or 0, 1
    initial_cols = [F.array("symbol").alias("ranks"), F.col("symbol").alias("rank")]
    suffixes = materialize_round(
        symbols.select("at", "rest", "size", *initial_cols), prefix_len
    )
    finished = suffixes.filter(F.col("size") <= prefix_len)
    while prefix_len < max_length:
        active, prefix_len = suffixes.filter(F.col("size") > prefix_len), 2 * prefix_len
        pairs = ranked(active.select("rank", "ahead").distinct(), "doubled")
        rank_cols = [
            F.array_append("ranks", F.col("doubled")).alias("ranks"),
            "doubled",
        ]
        reranked = active.join(pairs, ["rank", "ahead"]).select(
            "at", "rest", "size", *rank_cols
        )
        suffixes = materialize_round(
            reranked.withColumnRenamed("doubled", "rank"), prefix_len
        )
        finished = finished.union(suffixes.filter(F.col("size") <= prefix_len))
    return finished.select("at", "rest", "ranks")


def _lcp_bounds(suffixes: DataFrame, n_blocks: int) -> DataFrame:
    """Compute lower and upper bounds on the LCP of each sorted suffix and its predecessor.

    Adjacent suffixes that share ``c`` ranks share between ``2^(c - 1)`` and ``2^c - 1`` symbols.
    """
    suffix = F.struct("at", "rest", "ranks")
    block_predecessors = (
        suffixes.groupBy("block")
        .agg(F.max_by(suffix, "place").alias("last"))
        .select("block", F.lag("last").over(Window.orderBy("block")).alias("handed_on"))
    )
    previous_in_block = F.lag(suffix).over(Window.partitionBy("block").orderBy("place"))
    rank_matches = F.zip_with(
        "ranks", "previous.ranks", lambda left, right: left == right
    )
    span = F.pow(2, F.size(F.filter(rank_matches, lambda is_match: is_match))).cast(
        "long"
    )

    def clamp_length(length: Column) -> Column:
        clamped = F.least(length, F.col("rest"), F.col("previous.rest"))
        return F.when(F.col("previous").isNull(), 0).otherwise(clamped)

    return (
        suffixes.join(broadcast_if_small(block_predecessors, n_blocks), "block")
        .withColumn("previous", F.coalesce(previous_in_block, "handed_on"))
        .select(
            "block",
            "place",
            "at",
            F.col("previous.at").alias("before"),
            clamp_length(F.shiftright(span, 1)).alias("low"),
            clamp_length(span - 1).alias("high"),
        )
    )


def _measure_lcp(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each pair's exact LCP by finding the first mismatch between its bounds.

    All suffixes of a repeated substring are at the same offset from their predecessors. They share
    one comparison per range, so the cost of a long repeat is linear rather than quadratic.
    """
    group_keys = ["shift", "low", "stretch"]
    pairs = pairs.withColumns(
        {
            "shift": F.col("before") - F.col("at"),
            "stretch": F.expr("at div low"),
            "probe": F.col("at") + F.col("low"),
        }
    )
    symbol_lookup = symbols.select(F.col("at").alias("probe"), "symbol")
    mismatches = (
        pairs.groupBy(*group_keys)
        .agg(
            F.sequence(F.min("probe"), F.max(F.col("at") + F.col("high")) - 1).alias(
                "probes"
            )
        )
        .select(*group_keys, F.explode("probes").alias("probe"))
        .join(symbol_lookup, "probe")
        .withColumn("opposite", F.col("probe") + F.col("shift"))
        .join(symbol_lookup.toDF("opposite", "other"), "opposite")
        .filter(F.col("symbol") != F.col("other"))
        .select(*group_keys, "probe", F.col("probe").alias("mismatch"))
    )
    next_mismatch = F.min("mismatch").over(
        Window.partitionBy(*group_keys).orderBy(F.desc("probe"))
    )
    return (
        pairs.unionByName(mismatches, allowMissingColumns=True)
        .withColumn("lcp", F.least(next_mismatch - F.col("at"), F.col("high")))
        .filter(F.col("at").isNotNull())
    )
