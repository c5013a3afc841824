"""Deduplication, validation and aggregation of matchup prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.schemas import POOL, SIDES

REQUEST_COLUMNS = ["request_id", *POOL, *SIDES]


def deduplicate_requests(matchups: DataFrame) -> DataFrame:
    """Return one row per request, dropping retries, which are exact duplicates."""
    return matchups.select(*REQUEST_COLUMNS).distinct()


def valid_matchups(matchups: DataFrame) -> DataFrame:
    """Filter to matchups whose two teams are non-null and different."""
    return matchups.filter(F.col("home_team") != F.col("away_team"))


def frequent_matchups(matchups: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return matchups that make up at least ``min_share`` of valid requests, including retries."""
    valid = valid_matchups(matchups)
    counts = valid.groupBy(*POOL, *SIDES).agg(F.count("*").alias("n_requests"))
    return counts.filter(
        F.col("n_requests") / valid.select(F.count("*")).scalar() >= min_share
    )
