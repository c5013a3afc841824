"""Query plans for validating and forecasting knockout brackets."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs import forecast
from matchlytics.jobs.refresh import refresh_all
from matchlytics.operators import knockout, names
from matchlytics.operators.brackets import ENTRANT_KEY, bracket_entrants, tie_features
from matchlytics.operators.elo import current_ratings
from matchlytics.operators.features import form_with_defaults
from matchlytics.operators.form import FORM_COLUMNS
from matchlytics.plans.features import latest_form
from matchlytics.plans.inputs import (
    model_store,
    priced_entrants,
    ranked_matches,
    raw_matches,
)
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table, table_path


def _load_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "brackets")


def lock_brackets_from_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seeded first-round pairings for each completed tournament and year."""
    brackets_df = forecast.lock_brackets(
        raw_matches(spark, data_dir), Store.temporary(spark)
    )
    return brackets_df.drop("bracket_id")


def validate_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each knockout bracket and return its status: ``ok`` or the failure reason."""
    store = Store.temporary(spark)
    forecast.admit_brackets(_load_brackets(spark, data_dir), store)
    return store.read(forecast.BRACKET_VERDICTS)


def unknown_entrant_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known team name for each unmatched entrant."""
    matches_df = ranked_matches(spark, data_dir)
    return names.unknown_entrant_suggestions(
        _load_brackets(spark, data_dir), matches_df
    )


def bracket_tie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for every possible bracket tie, using defaults for unknown teams."""
    entrants_df = bracket_entrants(_load_brackets(spark, data_dir))
    return tie_features(
        materialize(form_with_defaults(entrants_df, latest_form(spark, data_dir)))
    )


def advancement_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's advancement probability per round from bookmaker odds."""
    return knockout.advancement_odds(*priced_entrants(spark, data_dir))


def title_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bracket's late-stage and title percentages based on bookmaker odds."""
    odds_df = load_table(spark, data_dir, "tie_odds")
    return forecast.publish_leaderboard(
        _load_brackets(spark, data_dir), odds_df, Store.temporary(spark)
    )


def favourites_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each bracket by advancing the favourite in every tie."""
    return knockout.favourites_bracket(*priced_entrants(spark, data_dir))


def meeting_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting probability and round for each pair of entrants."""
    return knockout.meeting_odds(*priced_entrants(spark, data_dir))


def elo_bracket_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title probabilities from current Elo ratings."""
    ratings_df = current_ratings(raw_matches(spark, data_dir))
    return knockout.elo_title_odds(
        bracket_entrants(_load_brackets(spark, data_dir)), ratings_df
    )


def forecast_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entrant's late-stage and title percentages with the saved outcome model."""
    forecast_df = forecast.publish_forecast(
        _load_brackets(spark, data_dir), model_store(spark, data_dir)
    )
    return forecast_df.select(*forecast.FORECAST_COLUMNS)


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return each entrant's form and title percentage."""
    store = Store.temporary(spark)
    refresh_all(
        table_path(data_dir, "raw_matches"), table_path(data_dir, "brackets"), store
    )
    forecast_df = store.read(forecast.FORECAST)
    return forecast_df.select(
        *ENTRANT_KEY, "team", *FORM_COLUMNS, "team_rank", "win_title_pct"
    )
