"""An exact edit-distance join that uses blocking to avoid comparing all pairs in a large group."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.groups import get_max_group_size, repartition_by_keys
from matchlytics.schemas import POOL
from matchlytics.sources.scratch import materialize

MAX_EDITS = 2

# Strings are split into this many segments; two edits can affect at most two of them.
_PIECES = 12

# A block with more known names than this is subdivided.
_CROWD = 1000

_HEADING = ["pool_id", "heading"]


def find_similar_names(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return all same-pool (``asked``, ``known``) pairs within two edits, with their ``distance``.

    Each known name is indexed under one blocking key per way of masking two of its segments.
    A query probes the same keys, allowing each masked segment to be one character longer or
    shorter, so it finds every name within two edits. When many names share a key, as names from
    a common template do, blocking is repeated on just the masked text.
    """
    index_df = known.selectExpr(*POOL, "0L AS heading", "known", "known AS rest")
    probe_df = queries.selectExpr(*POOL, "0L AS heading", "asked", "asked AS rest")
    may_have_hot_keys = get_max_group_size(known, POOL) > _CROWD
    candidates = []
    while True:
        index_df, probe_df = _refine_blocking_keys(
            index_df, "known", slack=0
        ), _refine_blocking_keys(probe_df, "asked", slack=1)
        hot_keys = _find_hot_blocking_keys(index_df) if may_have_hot_keys else None
        if hot_keys is None or hot_keys.isEmpty():
            candidates.append(_join_candidates(index_df, probe_df))
            break
        candidates.append(
            _join_candidates(
                *(df.join(hot_keys, _HEADING, "anti") for df in (index_df, probe_df))
            )
        )
        index_df, probe_df = (
            materialize(df.join(hot_keys, _HEADING, "semi"))
            for df in (index_df, probe_df)
        )

    # Materialize so the distance is computed once per pair, not once per shared blocking key.
    pairs = materialize(reduce(DataFrame.union, candidates).distinct())
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("asked", "known", MAX_EDITS)
    )
    return scored_pairs.filter("distance >= 0")


def _join_candidates(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    # Prevent a broadcast: the planner underestimates the size of both sides after the explodes.
    return index_df.join(probe_df.hint("merge"), _HEADING).select(
        *POOL, "asked", "known"
    )


def _find_hot_blocking_keys(index_df: DataFrame) -> DataFrame:
    """Return the blocking keys of blocks that need to be subdivided.

    Names with at most ``MAX_EDITS`` masked characters are true near matches and are not counted.
    """
    sizes = index_df.filter(F.length("rest") > MAX_EDITS).groupBy(*_HEADING).count()
    return materialize(sizes.filter(F.col("count") > _CROWD).drop("count"))


def _refine_blocking_keys(df: DataFrame, name: str, slack: int) -> DataFrame:
    """Mask every pair of segments in ``rest``, letting each vary in length by up to ``slack``.

    The unmasked text is hashed into the blocking key, and the masked text becomes the new ``rest``.
    """

    def build_boundary_sql(segment: str, offset: str) -> str:
        return f"(int(size * ({segment}) div {_PIECES}) + {offset})"

    boundaries = [
        "0",
        build_boundary_sql("blank_a", "0"),
        build_boundary_sql("blank_a + 1", "growth_a"),
        build_boundary_sql("blank_b", "growth_a"),
        build_boundary_sql("blank_b + 1", "growth_a + growth_b"),
        "length",
    ]
    prefix, masked_a, middle, masked_b, suffix = (
        f"substring(rest, {start} + 1, {stop} - {start})"
        for start, stop in zip(boundaries, boundaries[1:])
    )
    return (
        repartition_by_keys(df, [*POOL, name])
        .distinct()
        .selectExpr("*", "length(rest) AS length")
        .selectExpr("*", f"explode(sequence({-slack}, {slack})) AS growth_a")
        .selectExpr("*", f"explode(sequence({-slack}, {slack})) AS growth_b")
        .selectExpr("*", "length - growth_a - growth_b AS size")
        .selectExpr("*", f"explode(sequence(0, {_PIECES - 2})) AS blank_a")
        .selectExpr("*", f"explode(sequence(blank_a + 1, {_PIECES - 1})) AS blank_b")
        .selectExpr(
            *POOL,
            f"xxhash64(heading, size, blank_a, blank_b, {prefix}, {middle}, {suffix}) AS heading",
            name,
            f"concat({masked_a}, {masked_b}) AS rest",
        )
    )
