"""Reports that compare match results with pre-match ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.probability import round_rating, elo_expected
from matchlytics.functions.results import actual_score, match_year
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.matches import contested, has_scores, team_perspectives
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.schemas import POOL, SCORES, SIDES, TEAM


def squared_error(expected: Column) -> Column:
    """Return the squared error between the expected and actual home score."""
    residual = actual_score(*SCORES) - expected
    return residual * residual


def biggest_upsets(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` wins per pool by the winner's pre-match rating deficit."""
    rated = elo_ratings(results, keep=["match_id", *POOL, *SIDES, *SCORES])
    upsets = (
        team_perspectives(rated)
        .withColumn("deficit", round_rating(F.col("opponent_elo") - F.col("team_elo")))
        .filter((F.col("goals_for") > F.col("goals_against")) & (F.col("deficit") > 0))
        .withColumnsRenamed({"team": "winner", "opponent": "loser"})
    )
    top_upsets = top_n_per_group(
        upsets, POOL, [F.desc("deficit"), "match_id"], n, "place"
    )
    return top_upsets.select(*POOL, "place", "match_id", "winner", "loser", "deficit")


def schedule_strength(results: DataFrame) -> DataFrame:
    """Compute the mean opponent rating and total expected and actual score per team and year."""
    rated = elo_ratings(results, keep=[*POOL, "match_date", *SIDES, *SCORES])
    return (
        team_perspectives(contested(rated))
        .groupBy(*TEAM, match_year())
        .agg(
            F.count("*").alias("n_matches"),
            F.avg("opponent_elo").alias("mean_opponent_elo"),
            F.sum(elo_expected("team_elo", "opponent_elo")).alias("expected_score"),
            F.sum(actual_score("goals_for", "goals_against")).alias("actual_score"),
        )
    )


def elo_k_sweep(
    results: DataFrame, k_factors: Sequence[int] = (10, 20, 30, 40, 60)
) -> DataFrame:
    """Replay every pool with each K-factor and flag the one with the lowest mean squared error."""
    errors = (
        elo_ratings(results, k_factors, keep=[*POOL, *SCORES])
        .filter(has_scores())
        .groupBy(*POOL, F.expr("int(elo_k) AS k"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(squared_error(elo_expected("home_elo", "away_elo"))).alias(
                "mean_squared_error"
            ),
        )
    )
    error_window = Window.partitionBy(*POOL).orderBy(
        F.round("mean_squared_error", 9), "k"
    )
    return errors.withColumn("is_best", F.row_number().over(error_window) == 1)


def approx_rating_quantiles(
    results: DataFrame,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate yearly pre-match rating percentiles, with rank error of at most ``1 / accuracy``."""
    ratings = elo_ratings(results, keep=["match_date"]).select(
        match_year(), F.explode(F.array("home_elo", "away_elo")).alias("elo")
    )
    yearly = ratings.groupBy("match_year").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("elo", [pct / 100 for pct in percents], accuracy).alias(
            "rating"
        ),
        F.lit(list(percents)).alias("pct"),
    )
    exploded = yearly.select(
        "match_year", "n_values", F.inline(F.arrays_zip("pct", "rating"))
    )
    return exploded.select("match_year", "pct", "n_values", "rating")
