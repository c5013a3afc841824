"""Publish matchup predictions and bracket forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.jobs.prepare import LATEST_FORM, TEAM_FEATURES
from matchlytics.jobs.train import load_saved_model
from matchlytics.models.forecasts import forecast_brackets, predict_matchups
from matchlytics.operators.brackets import (
    ENTRANT_KEY,
    bracket_entrants,
    validate_brackets,
)
from matchlytics.operators.form import FORM_COLUMNS
from matchlytics.operators.knockout import (
    STAGES,
    advancement_report,
    bookmaker_probabilities,
    title_leaderboard,
)
from matchlytics.operators.requests import deduplicate_requests
from matchlytics.operators.seeding import seeded_brackets
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import BRACKETS, POOL, SIDES, TEAM
from matchlytics.sources.csv_files import write_csv
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.store import Store

BRACKET_SEEDS = "bracket_seeds"
LOCKED_BRACKETS = "locked_brackets"
BRACKET_VERDICTS = "bracket_verdicts"
ENTRANTS = "entrants"
QUARANTINED_BRACKETS = "quarantined_brackets"
FORECAST = "forecast"
FORECAST_CSV = "forecast.csv"
LEADERBOARD_CSV = "title_leaderboard.csv"

FORECAST_COLUMNS = [*ENTRANT_KEY, "team", "known", *STAGES]


def read_latest_form(store: Store) -> DataFrame:
    """Read each team's latest form, which is stored alongside the team feature table."""
    return store.read(LATEST_FORM)


def known_teams(store: Store, pool_id: int) -> DataFrame:
    """Return the sorted team names that are valid in a pool's matchups."""
    return (
        read_latest_form(store)
        .filter(F.col("pool_id") == pool_id)
        .select("team")
        .sort("team")
    )


def team_directory(store: Store) -> DataFrame:
    """List each pool's ``known_teams``, numbered by name, with match counts and latest form."""
    latest_form = read_latest_form(store)
    match_count_expr = F.expr("count_if(is_home = 1 OR team <> opponent) AS n_matches")
    match_counts = store.read(TEAM_FEATURES).groupBy(*TEAM).agg(match_count_expr)
    return (
        with_row_numbers(
            latest_form, POOL, {"list_no": ["team"]}, at_most=latest_form.count()
        )
        .join(match_counts, TEAM)
        .select(
            *TEAM, "list_no", "n_matches", "last_match_date", *FORM_COLUMNS, "team_rank"
        )
    )


def answer_matchups(matchups: DataFrame, store: Store) -> DataFrame:
    """Score deduplicated requests with the saved model and stored form, without retraining."""
    model = load_saved_model(store)
    return predict_matchups(
        model, deduplicate_requests(matchups), read_latest_form(store)
    )


def predict_pairing(
    store: Store, pool_id: int, home_team: str, away_team: str
) -> DataFrame:
    """Score a single matchup like ``answer_matchups``, reading only the two teams' rows."""
    model = load_saved_model(store)
    team_filter = (F.col("pool_id") == pool_id) & F.col("team").isin(
        home_team, away_team
    )
    matchup = store.spark.createDataFrame(
        [(pool_id, home_team, away_team)], [*POOL, *SIDES]
    )
    return predict_matchups(model, matchup, read_latest_form(store).filter(team_filter))


def lock_brackets(results: DataFrame, store: Store, max_size: int = 16) -> DataFrame:
    """Seed a bracket from the final standings of each completed tournament.

    Returns the matchups with their stages and seeds. The same matchups are written to
    ``LOCKED_BRACKETS`` in the schema that ``publish_forecast`` expects.
    """
    bracket_seeds = store.replace(BRACKET_SEEDS, seeded_brackets(results, max_size))
    store.replace(LOCKED_BRACKETS, bracket_seeds.select(*BRACKETS.names))
    return bracket_seeds


def admit_brackets(brackets: DataFrame, store: Store) -> DataFrame:
    """Write each bracket's validation status, quarantine invalid ones, and return the entrants."""
    validation_results = store.replace(BRACKET_VERDICTS, validate_brackets(brackets))
    rejection_reasons = validation_results.filter("status <> 'ok'").selectExpr(
        "bracket_id", "status AS reason"
    )
    entrants, _ = run_concurrently(
        store.spark,
        lambda: store.replace(ENTRANTS, bracket_entrants(brackets, validation_results)),
        lambda: store.replace(
            QUARANTINED_BRACKETS, brackets.join(rejection_reasons, "bracket_id")
        ),
    )
    return entrants


def publish_forecast(brackets: DataFrame, store: Store) -> DataFrame:
    """Forecast valid brackets with the saved model, and write the result as a table and as CSV."""
    model = load_saved_model(store)
    latest_form = read_latest_form(store)
    entrants = admit_brackets(brackets, store)
    with scratch_scope(store.spark):
        forecast = store.replace(
            FORECAST, forecast_brackets(model, entrants, latest_form)
        )
    sorted_forecast = forecast.orderBy("bracket_id", F.desc("win_title_pct"), "team")
    write_csv(sorted_forecast.select(*FORECAST_COLUMNS), store.path(FORECAST_CSV))
    return forecast


def publish_leaderboard(
    brackets: DataFrame, tie_odds: DataFrame, store: Store
) -> DataFrame:
    """Compute each valid bracket's title leaderboard from bookmaker odds and write it as CSV."""
    entrants = materialize(bracket_entrants(brackets))
    report = materialize(
        advancement_report(entrants, bookmaker_probabilities(tie_odds))
    )
    leaderboard = title_leaderboard(report).select(
        "bracket_id", "team", "place", *STAGES
    )
    write_csv(leaderboard.orderBy("bracket_id", "place"), store.path(LEADERBOARD_CSV))
    return leaderboard
