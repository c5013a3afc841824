"""Team ratings fitted jointly on all results, independent of match order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import ELO_SCALE
from matchlytics.functions.results import actual_score, goal_diff
from matchlytics.graphs.paired_fit import LINEAR, LOGISTIC, fit_parameters
from matchlytics.operators.elo import START_RATING
from matchlytics.operators.matches import contested, max_pool_size, team_perspectives
from matchlytics.schemas import POOL, SCORES
from matchlytics.sources.scratch import materialize

_TEAM_PREFIX = "team:"
_HOME_ADVANTAGE = "home edge"


def bradley_terry_ratings(results: DataFrame, prior_draws: float = 2.0) -> DataFrame:
    """Fit Elo-scaled Bradley-Terry ratings, so each team's expected score equals its actual score.

    As regularisation, each team gets ``prior_draws`` pseudo-draws against an opponent fixed at the
    starting rating, which keeps the rating of an unbeaten team finite.
    """
    observations = (
        team_perspectives(contested(results))
        .filter(F.col("team") < F.col("opponent"))
        .groupBy(*POOL, F.col("team").alias("plus"), F.col("opponent").alias("minus"))
        .agg(
            F.count("*").alias("n"),
            F.sum(actual_score("goals_for", "goals_against")).alias("total"),
            F.lit(None).cast("string").alias("shared"),
        )
    )
    parameters = fit_parameters(
        observations, LOGISTIC, prior_draws, 1e-6, max_pool_size(results)
    )
    return parameters.select(
        *POOL,
        F.col("name").alias("team"),
        F.col("n").cast("long").alias("n_matches"),
        (START_RATING + F.col("value") * (ELO_SCALE / math.log(10))).alias("rating"),
    )


def goal_margin_ratings(results: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit ratings in goals and each pool's ``home_edge`` by ridge regression on goal margins."""

    def add_team_prefix(team_col: str) -> Column:
        return F.concat(F.lit(_TEAM_PREFIX), team_col)

    home_term = F.when(~F.col("neutral").eqNullSafe(True), _HOME_ADVANTAGE).alias(
        "shared"
    )
    observations = (
        contested(results)
        .groupBy(
            *POOL,
            add_team_prefix("home_team").alias("plus"),
            add_team_prefix("away_team").alias("minus"),
            home_term,
        )
        .agg(F.count("*").alias("n"), F.sum(goal_diff(*SCORES)).alias("total"))
    )
    parameters = materialize(
        fit_parameters(observations, LINEAR, l2_penalty, 1e-4, max_pool_size(results))
    )
    is_home_advantage = F.col("name") == _HOME_ADVANTAGE
    home_advantages = parameters.filter(is_home_advantage).select(
        *POOL, F.col("value").alias("home_edge")
    )
    return (
        parameters.filter(~is_home_advantage)
        .join(home_advantages, POOL, "left")
        .select(
            *POOL,
            F.substr("name", F.lit(len(_TEAM_PREFIX) + 1)).alias("team"),
            F.col("n").cast("long").alias("n_matches"),
            F.col("value").alias("goal_rating"),
            F.coalesce("home_edge", F.lit(0.0)).alias("home_edge"),
        )
    )
