"""PageRank on the match graph, with edges from loser to winner and in both directions for draws."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.results import actual_score
from matchlytics.operators.matches import contested, max_pool_size, team_perspectives
from matchlytics.scaling.arrays import (
    encode_names,
    build_pool_table,
    solve_by_pool_size,
)
from matchlytics.scaling.joins import broadcast_if_small, held_by, hint_shuffle_join
from matchlytics.schemas import POOL, TEAM
from matchlytics.sources.scratch import LoopState, materialize


def win_graph_pagerank(
    results: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each team's PageRank as ``prestige``. Values sum to 1 within each pool.

    Teleport and dangling-node mass is distributed uniformly over the pool. Iteration stops when
    the largest relative change is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    edges = (
        team_perspectives(contested(results))
        .groupBy(*TEAM, "opponent")
        .agg(F.sum(actual_score("goals_against", "goals_for")).alias("weight"))
    )
    return solve_by_pool_size(
        edges,
        lambda pool: _pagerank_in_task(pool, damping, tolerance),
        lambda pools: _pagerank_by_joins(pools, damping, tolerance),
        "pool_id long, team string, prestige double",
        at_most=2 * max_pool_size(results),
    )


def _max_iterations(damping: float, tolerance: float, n_teams: int) -> int:
    """Return an upper bound on the number of iterations needed to converge.

    Each iteration scales the error by ``damping``, and no rank is below (1 - damping) / n_teams.
    """
    return max(
        1, math.ceil(math.log(tolerance * (1 - damping) / (2 * n_teams), damping))
    )


def _pagerank_in_task(edges: pa.Table, damping: float, tolerance: float) -> pa.Table:
    names, (src, dst) = encode_names(edges, ["team", "opponent"])
    weight = edges["weight"].to_numpy()
    n_teams = len(names)
    transition_probs = (
        damping * weight / np.where(weight > 0, np.bincount(src, weight)[src], 1)
    )
    ranks = np.full(n_teams, 1 / n_teams)
    for _ in range(_max_iterations(damping, tolerance, n_teams)):
        contribs = np.bincount(dst, transition_probs * ranks[src], n_teams)
        ranks, prev_ranks = contribs + (1 - contribs.sum()) / n_teams, ranks
        if np.abs(ranks / prev_ranks - 1).max() <= tolerance:
            break
    return build_pool_table(edges, team=names, prestige=ranks)


def _pagerank_by_joins(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    teams = materialize(edges.groupBy(*TEAM).agg(F.sum("weight").alias("given")))
    transitions = materialize(
        edges.filter(F.col("weight") > 0)
        .join(hint_shuffle_join(teams), TEAM)
        .select(
            *TEAM,
            "opponent",
            (damping * F.col("weight") / F.col("given")).alias("share"),
        )
    )
    n_pools = teams.select(*POOL).distinct().count()

    def distribute_remaining_mass(team_contribs: DataFrame) -> DataFrame:
        remaining_mass = team_contribs.groupBy(*POOL).agg(
            ((1 - F.sum("received")) / F.count("*")).alias("rest")
        )
        with_remaining_mass = team_contribs.join(
            broadcast_if_small(remaining_mass, n_pools), POOL
        )
        return with_remaining_mass.withColumn(
            "prestige", F.col("received") + F.col("rest")
        )

    state = LoopState()
    ranks = distribute_remaining_mass(teams.withColumn("received", F.lit(0.0)))
    with held_by(transitions, TEAM) as cached_transitions:
        for _ in range(_max_iterations(damping, tolerance, teams.count())):
            contribs = (
                cached_transitions.join(hint_shuffle_join(ranks), TEAM)
                .groupBy(*POOL, F.col("opponent").alias("team"))
                .agg(F.sum(F.col("share") * F.col("prestige")).alias("received"))
            )
            prev_ranks = ranks.select(*TEAM, F.col("prestige").alias("earlier"))
            team_contribs = prev_ranks.join(
                hint_shuffle_join(contribs), TEAM, "left"
            ).fillna({"received": 0.0})
            ranks = distribute_remaining_mass(state.store(team_contribs))
            if (
                ranks.selectExpr("max(abs(prestige / earlier - 1))").first()[0]
                <= tolerance
            ):
                break
    return ranks.select(*TEAM, "prestige")
