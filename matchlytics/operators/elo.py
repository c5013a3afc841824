"""Elo ratings over the full history of every pool."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.results import actual_score
from matchlytics.operators.elo_replay import AMOUNT_COL, EloReplay, rating_steps
from matchlytics.operators.elo_segments import replay_in_segments
from matchlytics.operators.matches import filter_usable
from matchlytics.scaling.groups import apply_by_group_size, get_max_group_size
from matchlytics.schemas import MATCH_ORDER, POOL, SCORES, SIDES, TEAM
from matchlytics.session import max_replay_rows

# Maximum rating change per match, and the initial rating of a new team.
K_FACTOR = 20.0
START_RATING = 1500.0

_SINGLE_POOL_COL = "_pool"


def elo_ratings(
    results: DataFrame,
    k: float | Sequence[float] = K_FACTOR,
    start: float = START_RATING,
    *,
    keep: Sequence[str] | None = None,
    pool: Sequence[str] = POOL,
    order: Sequence[str] = MATCH_ORDER,
    opening: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Compute Elo ratings for usable results in ``order``, partitioned by any ``pool`` columns.

    Returns the ``keep`` columns (all by default) with the pre-match ``home_elo`` and
    ``away_elo``, the ``elo_shift`` transferred from away to home, and a ``replay_no`` that
    increases with the sort order. A missing score counts as an away win, and if a team plays
    itself only the away update applies.

    Multiple K-factors in ``k`` share one sort and produce one row each, labelled in ``elo_k``.
    ``opening`` has a ``rating`` per pool and ``team`` to resume from; other teams begin at
    ``start``. ``at_most`` is the size of the largest pool, if already known.
    """
    keep = list(keep or results.columns)
    is_multi_k = isinstance(k, Sequence)
    if not pool:
        pool = [_SINGLE_POOL_COL]
        results = results.withColumn(_SINGLE_POOL_COL, F.lit(0))
        opening = (
            None if opening is None else opening.withColumn(_SINGLE_POOL_COL, F.lit(0))
        )
    replay = EloReplay(
        pool, order, keep, list(map(float, k if is_multi_k else [k])), float(start)
    )
    matches = filter_usable(results).select(
        *dict.fromkeys([*pool, *order, *SIDES, *keep]),
        actual_score(*SCORES).alias(AMOUNT_COL),
    )
    max_rows = max_replay_rows(results.sparkSession)
    if (at_most or get_max_group_size(results, pool)) <= max_rows:
        rated = replay.whole(matches, opening)
    else:
        rated = apply_by_group_size(
            matches,
            pool,
            lambda small_pools: replay.whole(small_pools, opening),
            lambda large_pools: replay_in_segments(replay, large_pools, opening),
            limit=max_rows,
        )
    return rated if is_multi_k else rated.drop("elo_k")


def closing_rating() -> Column:
    """Return an aggregate over ``rating_steps`` for the rating after the group's last match."""
    return F.expr("max_by(rating, replay_no) AS rating")


def final_ratings(rated: DataFrame) -> DataFrame:
    """Aggregate rated matches to each team's ``n_matches``, last ``rating`` and ``peak_rating``."""
    by_team = rating_steps(rated).groupBy(*TEAM)
    return by_team.agg(
        F.count("*").alias("n_matches"),
        closing_rating(),
        F.max("rating").alias("peak_rating"),
    )


def current_ratings(
    results: DataFrame, opening: DataFrame | None = None, at_most: int | None = None
) -> DataFrame:
    """Compute ``final_ratings`` directly from match results."""
    rated = elo_ratings(results, keep=[*POOL, *SIDES], opening=opening, at_most=at_most)
    return final_ratings(rated)
