"""Queries that run a streaming job over all available input and read back its output table."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.plans.inputs import model_store
from matchlytics.schemas import SCORES, SIDES, TABLES
from matchlytics.sources.store import Store
from matchlytics.sources.tables import table_path
from matchlytics.streaming import forecasts, results
from matchlytics.streaming.feeds import read_feed


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table_name), TABLES[table_name])


def stream_result_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed results, corrections and withdrawals; return each match's latest version."""
    store = Store.temporary(spark)
    updates = _read_table_stream(spark, data_dir, "result_updates")
    results.stream_result_upserts(updates, store).awaitTermination()
    latest_results = results.newest_results_table(store).read()
    return latest_results.select(
        "match_id",
        "update_id",
        "n_versions",
        "withdrawn",
        "pool_id",
        "match_date",
        *SIDES,
        *SCORES
    )


def stream_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-match Elo ratings for streamed results in arrival order."""
    store = Store.temporary(spark)
    results.stream_elo_ratings(
        _read_table_stream(spark, data_dir, "raw_matches"), store
    ).awaitTermination()
    rated = results.rated_matches_table(store).read()
    return rated.select("match_id", "pool_id", "home_elo", "away_elo")


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-form lookup table, updated incrementally from streamed ranked matches."""
    store = Store.temporary(spark)
    results.stream_team_form(
        _read_table_stream(spark, data_dir, "ranked_matches"), store
    ).awaitTermination()
    return results.live_form_table(store).read().drop("recent")


def stream_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest match date of late-arriving results per pool and week."""
    store = Store.temporary(spark)
    results.stream_late_results(
        _read_table_stream(spark, data_dir, "raw_matches"), store
    ).awaitTermination()
    return results.lateness_table(store).read()


def stream_matchup_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score each streamed request that names two different known teams."""
    store = model_store(spark, data_dir)
    forecasts.stream_matchup_scoring(
        _read_table_stream(spark, data_dir, "matchups"), store
    ).awaitTermination()
    return forecasts.predictions_table(store).read()


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and log-loss per forecaster from streamed tips and results."""
    store = Store.temporary(spark)
    tips = _read_table_stream(spark, data_dir, "match_tips")
    matches = _read_table_stream(spark, data_dir, "raw_matches")
    forecasts.stream_forecast_monitor(tips, matches, store).awaitTermination()
    return forecasts.monthly_scores_table(store).read().drop("n_correct", "total_loss")
