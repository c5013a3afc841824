"""Point-in-time Elo ranks of both teams at the start of each match day, without look-ahead.

Each team and match day emits two events: weight -1 for the opening rating (0 on the team's
debut) and weight +1 for the closing rating. A rank is 1 plus the summed weights of the pool's
higher ratings on earlier days, which ``scaling.dominance`` computes without pairwise comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.probability import round_rating
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.matches import max_pool_size, side_value, team_perspectives
from matchlytics.operators.rating_history import daily_ratings
from matchlytics.scaling.arrays import encode_names, solve_by_pool_size
from matchlytics.scaling.dominance import sum_preceding_greater_weights, weight_above
from matchlytics.scaling.joins import lookup
from matchlytics.schemas import POOL, SIDES, TEAM
from matchlytics.sources.scratch import materialize

_RANKS = "match_id long, home_rank long, away_rank long, n_rated long"


def point_in_time_ranks(results: DataFrame) -> DataFrame:
    """Compute ``home_rank`` and ``away_rank`` among the ``n_rated`` teams seen on earlier dates."""
    pool_size = max_pool_size(results)
    rated = elo_ratings(
        results, keep=["match_id", *POOL, "match_date", *SIDES], at_most=pool_size
    )
    return solve_by_pool_size(
        rated, _ranks_in_task, _ranks_by_joins, _RANKS, pool_size, growth=2
    )


def _ranks_in_task(rated: pa.Table) -> pa.Table:
    _, team_codes = encode_names(rated, SIDES)
    home, away, shift, replay_no = (
        rated[name].to_numpy()
        for name in ("home_elo", "away_elo", "elo_shift", "replay_no")
    )
    date = rated["match_date"].cast(pa.int32()).to_numpy()

    # Sort both sides of every match by team and replay order, then reduce to one per team and day.
    team = np.concatenate(team_codes)
    day = np.tile(date, 2)
    order = np.lexsort((np.tile(replay_no, 2), team))
    is_new_team = np.diff(team[order], prepend=-1) != 0
    is_new_day = is_new_team | (np.diff(day[order], prepend=0) != 0)
    first = order[is_new_day]
    last = order[np.roll(is_new_day, -1)]
    debut = is_new_team[is_new_day]
    opening = np.append(home, away)[first]
    closing = np.append(home + shift, away - shift)[last]

    n_higher = sum_preceding_greater_weights(
        times=np.tile(day[first], 2),
        values=np.append(opening, closing).round(6),
        weights=np.append(debut - 1, np.ones(len(debut), int)),
    )
    rank = np.empty(len(order), np.int64)
    rank[order] = 1 + n_higher[is_new_day.cumsum() - 1]
    return pa.table(
        [
            rated["match_id"],
            *np.split(rank, 2),
            np.sort(day[first][debut]).searchsorted(date),
        ],
        ["match_id", "home_rank", "away_rank", "n_rated"],
    )


def _ranks_by_joins(rated: DataFrame) -> DataFrame:
    debut = F.row_number().over(Window.partitionBy(*TEAM).orderBy("match_date")) == 1
    extra_columns = {"debut": debut, "day_no": F.monotonically_increasing_id()}
    team_days = materialize(daily_ratings(rated).withColumns(extra_columns))

    opening = F.struct(
        round_rating("morning_rating").alias("value"),
        F.expr("if(debut, 0, -1) AS weight"),
    )
    closing = F.struct(round_rating("rating").alias("value"), F.lit(1).alias("weight"))
    time = F.unix_date("match_date").alias("time")
    # Leave out team names: the per-task row limit only bounds memory if rows have a fixed width.
    events = team_days.select(
        *POOL, "day_no", time, F.inline(F.array(opening, closing))
    )
    opening_ranks = (
        weight_above(events, POOL, ["day_no", "weight"])
        .filter("weight < 1")
        .join(team_days.select("day_no", "team"), "day_no")
        .selectExpr(*TEAM, "time", "above + 1 AS rank")
    )
    cumulative_debuts = F.sum("debuts").over(Window.partitionBy(*POOL).orderBy("time"))
    rated_team_counts = (
        team_days.groupBy(*POOL, time)
        .agg(F.count_if("debut").alias("debuts"))
        .select(*POOL, "time", (cumulative_debuts - F.col("debuts")).alias("n_rated"))
    )
    sides = team_perspectives(rated).select("match_id", "is_home", *TEAM, time)
    return (
        lookup(
            sides.join(opening_ranks, [*TEAM, "time"]),
            rated_team_counts,
            [*POOL, "time"],
        )
        .groupBy("match_id")
        .agg(
            side_value("rank", "home").alias("home_rank"),
            side_value("rank", "away").alias("away_rank"),
            F.max("n_rated").alias("n_rated"),
        )
    )
