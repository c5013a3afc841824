"""Queries for Elo ratings, derived rankings and reports, and graph-based ratings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.probability import elo_expected
from matchlytics.graphs import islands, prestige, strengths
from matchlytics.jobs import maintain, prepare
from matchlytics.operators import (
    elo,
    morning_ranks,
    names,
    ranks,
    rating_history,
    rating_reports,
)
from matchlytics.plans.inputs import raw_matches
from matchlytics.schemas import RANKED_MATCHES, TEAM
from matchlytics.sources.csv_files import read_matches_csv
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table, table_path

# Results received on or after this date belong to the second batch.
SECOND_BATCH_START = datetime.date(2024, 1, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-match ratings and the home team's expected score for each match."""
    rated = elo.elo_ratings(raw_matches(spark, data_dir), keep=["match_id", "pool_id"])
    expected = elo_expected("home_elo", "away_elo").alias("home_expected")
    return rated.select("match_id", "pool_id", "home_elo", "away_elo", expected)


def prepare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared matches to CSV and read them back."""
    store = Store.temporary(spark)
    prepare.prepare_match_file(table_path(data_dir, "raw_matches"), store)
    return read_matches_csv(spark, store.path(prepare.PREPARED_MATCHES), RANKED_MATCHES)


def elo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pool's teams by current rating and include their peak ratings."""
    return ranks.elo_leaderboard(raw_matches(spark, data_dir))


def unified_elo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard after mapping variant and misspelt team names to canonical names."""
    results = raw_matches(spark, data_dir)
    name_mapping = materialize(names.unify_team_spellings(results))
    return ranks.elo_leaderboard(names.apply_spellings(results, name_mapping))


def year_end_team_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by rating at the end of each year and include the previous year's rank."""
    return ranks.year_end_team_ranks(raw_matches(spark, data_dir))


def point_in_time_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' ranks for each match as of the start of the match date."""
    return morning_ranks.point_in_time_ranks(raw_matches(spark, data_dir))


def rating_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each team's rating history with validity intervals (SCD Type 2)."""
    return maintain.store_rating_intervals(
        raw_matches(spark, data_dir), Store.temporary(spark)
    )


def matchup_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each matchup request to the team ratings as of the request date."""
    intervals = rating_history.rating_intervals(raw_matches(spark, data_dir))
    return rating_history.ratings_as_of(
        load_table(spark, data_dir, "matchups"), intervals
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wins per pool by the winner's rating deficit."""
    return rating_reports.biggest_upsets(raw_matches(spark, data_dir))


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean opponent rating and actual versus expected score per team and year."""
    return rating_reports.schedule_strength(raw_matches(spark, data_dir))


def elo_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's prediction error for five Elo K-factors."""
    return rating_reports.elo_k_sweep(raw_matches(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of pre-match ratings per year."""
    return rating_reports.approx_rating_quantiles(raw_matches(spark, data_dir))


def rerate_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's stored rating before and after merging the result updates."""
    store = Store.temporary(spark)
    maintain.load_history(raw_matches(spark, data_dir), store)
    maintain.refresh_ratings(store)
    before = (
        maintain.ratings_table(store)
        .read()
        .withColumnRenamed("rating", "rating_before")
    )
    maintain.merge_updates(load_table(spark, data_dir, "result_updates"), store)
    maintain.refresh_ratings(store)
    after = (
        maintain.ratings_table(store).read().withColumnRenamed("rating", "rating_after")
    )
    return before.join(after, TEAM, "full")


def resume_elo_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings after the first batch of results and after an incremental second batch."""
    store = Store.temporary(spark)
    results = raw_matches(spark, data_dir)
    is_second_batch = F.col("received_at") >= F.lit(SECOND_BATCH_START).cast(
        "timestamp_ntz"
    )
    maintain.rate_delivery(results.filter(~is_second_batch), store, 1)
    maintain.rate_delivery(results.filter(is_second_batch), store, 2)

    snapshots = maintain.snapshot_table(store)
    saved_ratings = snapshots.read(upto=1).select(
        *TEAM, F.col("rating").alias("saved_rating")
    )
    return saved_ratings.join(snapshots.changes(after=1), TEAM, "full").select(
        *TEAM,
        "saved_rating",
        F.coalesce("rating", "saved_rating").alias("rating"),
        F.coalesce("n_matches", F.lit(0)).alias("n_new"),
    )


def rating_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams in the match graph."""
    return islands.rating_islands(raw_matches(spark, data_dir))


def order_free_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry ratings to all results and return them on the Elo scale."""
    return strengths.bradley_terry_ratings(raw_matches(spark, data_dir))


def goal_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted goal margin ratings and each pool's home advantage."""
    return strengths.goal_margin_ratings(raw_matches(spark, data_dir))


def win_graph_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the win graph."""
    return prestige.win_graph_pagerank(raw_matches(spark, data_dir))
