"""Daily rating history and as-of lookups.

Matches are aggregated to one row per team and day before any window function runs, so window
partitions are bounded by the number of days, regardless of how many matches a team plays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.probability import elo_expected
from matchlytics.operators.elo import START_RATING, closing_rating, elo_ratings
from matchlytics.operators.elo_replay import rating_steps
from matchlytics.operators.matches import side_value, team_perspectives
from matchlytics.operators.requests import valid_matchups
from matchlytics.schemas import POOL, SIDES, TEAM


def daily_ratings(rated: DataFrame) -> DataFrame:
    """Return the opening ``morning_rating`` and closing ``rating`` per team and match day."""
    return (
        rating_steps(rated)
        .groupBy(*TEAM, "match_date")
        .agg(
            F.min_by("team_elo", "replay_no").alias("morning_rating"), closing_rating()
        )
    )


def rating_intervals(results: DataFrame) -> DataFrame:
    """Return ratings with SCD Type 2 validity intervals; ``valid_to`` is null if still current."""
    rated = elo_ratings(results, keep=[*POOL, *SIDES, "match_date"])
    next_match_date = F.lead("match_date").over(
        Window.partitionBy(*TEAM).orderBy("match_date")
    )
    return daily_ratings(rated).select(
        *TEAM,
        F.col("match_date").alias("valid_from"),
        next_match_date.alias("valid_to"),
        "rating"
    )


def ratings_as_of(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Look up both teams' ratings as of the start of the request date for each valid matchup."""
    sides = team_perspectives(valid_matchups(requests)).select(
        "request_id", "is_home", *TEAM, F.col("requested_at").cast("date").alias("day")
    )
    # Union request dates into each team's timeline, where they sort before that day's new rating.
    timeline = (
        sides.select(*TEAM, "day")
        .distinct()
        .unionByName(
            intervals.select(*TEAM, F.col("valid_from").alias("day"), "rating"),
            allowMissingColumns=True,
        )
    )
    window = Window.partitionBy(*TEAM).orderBy("day", F.isnotnull("rating"))
    latest_rating = F.coalesce(
        F.last("rating", ignorenulls=True).over(window), F.lit(START_RATING)
    )
    as_of = (
        timeline.withColumn("elo", latest_rating)
        .filter(F.isnull("rating"))
        .drop("rating")
    )
    return (
        sides.join(as_of, [*TEAM, "day"])
        .groupBy("request_id")
        .agg(
            side_value("elo", "home").alias("home_elo"),
            side_value("elo", "away").alias("away_elo"),
        )
        .withColumn("home_expected", elo_expected("home_elo", "away_elo"))
    )
