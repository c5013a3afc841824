"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The algorithm converges in few iterations even on long path graphs. High-degree nodes are handled
with partial aggregation and skew joins, so their edges are never collected into a single group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.joins import lookup
from matchlytics.sources.scratch import LoopState


def component_roots(
    edges: DataFrame,
    node_cols: tuple[str, str],
    group_cols: Sequence[str] = (),
    shortcut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Each ``group_cols`` group is a separate graph. Before each iteration, ``shortcut`` may rewrite
    the pointers, provided it preserves the components and each pointer targets a smaller node.
    """
    state = LoopState()
    oriented = edges.select(
        *group_cols,
        F.greatest(*node_cols).alias("node"),
        F.least(*node_cols).alias("root")
    )
    pointers = state.store(oriented.filter(F.col("node") != F.col("root")))
    while True:
        if shortcut:
            pointers = state.store(shortcut(pointers))
        if _is_star_forest(pointers, group_cols):
            return pointers
        pointers = state.store(
            _small_star(state.store(_large_star(pointers, group_cols)), group_cols)
        )


def _min_neighbors(pointers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the minimum out-neighbor of each node."""
    return pointers.groupBy(*group_cols, "node").agg(F.min("root").alias("first"))


def _large_star(pointers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    next_hops = _min_neighbors(pointers, group_cols).withColumnRenamed("node", "root")
    joined = lookup(pointers, next_hops, [*group_cols, "root"])
    return joined.select(
        *group_cols, "node", F.coalesce("first", "root").alias("root")
    ).distinct()


def _small_star(pointers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    node = F.when(F.col("root") == F.col("first"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup(
        pointers, _min_neighbors(pointers, group_cols), [*group_cols, "node"]
    )
    return joined.select(
        *group_cols, node.alias("node"), F.col("first").alias("root")
    ).distinct()


def _is_star_forest(pointers: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check that each node has at most one parent pointer and no node is both parent and child."""
    endpoints = pointers.select(*group_cols, "node").union(
        pointers.select(*group_cols, "root").distinct()
    )
    return (
        not endpoints.groupBy(*group_cols, "node")
        .count()
        .filter(F.col("count") > 1)
        .count()
    )
