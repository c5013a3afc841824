"""Connected components of the match graph. Ratings are only comparable within a component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.matches import max_pool_size, filter_usable
from matchlytics.scaling.arrays import (
    encode_names,
    build_pool_table,
    solve_by_pool_size,
)
from matchlytics.scaling.components import component_roots
from matchlytics.scaling.joins import lookup
from matchlytics.schemas import POOL, SIDES, TEAM
from matchlytics.sources.scratch import materialize

_COMPONENTS_SCHEMA = (
    "pool_id long, team string, island string, n_teams long, n_matches long"
)


def rating_islands(results: DataFrame) -> DataFrame:
    """Return each team's connected component, with the component's team and match counts.

    The ``island`` column identifies a component by the team name that sorts first in it.
    """
    edges = (
        filter_usable(results)
        .groupBy(
            *POOL, F.greatest(*SIDES).alias("team"), F.least(*SIDES).alias("other")
        )
        .agg(F.count("*").alias("n"))
    )
    return solve_by_pool_size(
        edges,
        _components_in_task,
        _components_by_joins,
        _COMPONENTS_SCHEMA,
        max_pool_size(results),
    )


def _components_in_task(edges: pa.Table) -> pa.Table:
    names, (src, dst) = encode_names(edges, ["team", "other"])
    component = np.arange(len(names))
    while (component[src] != component[dst]).any():
        endpoint_roots = component[src], component[dst]
        np.minimum.at(
            component, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
        )
        while (component[component] != component).any():
            component = component[component]
    match_counts = np.bincount(component[src], edges["n"].to_numpy()).astype(np.int64)
    return build_pool_table(
        edges,
        team=names,
        island=names.take(component),
        n_teams=np.bincount(component)[component],
        n_matches=match_counts[component],
    )


def _components_by_joins(edges: DataFrame) -> DataFrame:
    roots = component_roots(edges, ("team", "other"), POOL).toDF(*TEAM, "other")
    endpoints = edges.select(*TEAM, "n").union(edges.select(*POOL, "other", F.lit(0)))
    teams = materialize(
        endpoints.groupBy(*TEAM)
        .agg(F.sum("n").alias("n"))
        .join(roots, TEAM, "left")
        .select(*TEAM, F.coalesce("other", "team").alias("island"), "n")
    )
    component_sizes = teams.groupBy(*POOL, "island").agg(
        F.count("*").alias("n_teams"), F.sum("n").alias("n_matches")
    )
    return lookup(teams, component_sizes, [*POOL, "island"]).select(
        *TEAM, "island", "n_teams", "n_matches"
    )
