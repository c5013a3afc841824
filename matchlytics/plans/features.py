"""Query plans for team form, training sets and matchup features."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.functions.results import outcome_label
from matchlytics.jobs import maintain
from matchlytics.jobs.prepare import MATCHES, TEAM_FEATURES
from matchlytics.operators import features, form, matches, requests, split
from matchlytics.operators.ranks import prepare_matches
from matchlytics.plans.inputs import feature_store, ranked_matches, raw_matches
from matchlytics.schemas import FEATURES
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table


def build_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored team features, with five-match form for both sides of each match."""
    return feature_store(spark, data_dir).read(TEAM_FEATURES)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored form to stored matches on date and team; same-day matches cause join fan-out."""
    store = feature_store(spark, data_dir)
    return features.training_set(store.read(MATCHES), store.read(TEAM_FEATURES))


def training_set_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled training set with exactly one row per match."""
    labelled_df = features.fill_cold_start(
        features.match_features(ranked_matches(spark, data_dir))
    )
    return labelled_df.select("match_id", *FEATURES, "result")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of matches as the holdout set, stratified by result."""
    label_col = outcome_label("home_goals", "away_goals").alias("result")
    labelled_df = matches.filter_usable(ranked_matches(spark, data_dir)).select(
        "match_id", label_col
    )
    return split.stratified_split(labelled_df)


def feature_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and null counts for each model feature by year."""
    raw_features_df = features.match_features(ranked_matches(spark, data_dir))
    return features.feature_profile_by_year(raw_features_df)


def latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest form and published rank."""
    return form.latest_form(form.team_results(ranked_matches(spark, data_dir)))


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current form and Elo-based rank from raw results in a single plan."""
    prepared_df = prepare_matches(raw_matches(spark, data_dir))
    return form.latest_form(form.team_results(prepared_df)).drop("last_match_date")


def form_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-match form over 3-match, 10-match and 365-day rolling windows."""
    return form.form_horizons(ranked_matches(spark, data_dir))


def form_changes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge result updates and return the changed rows of the stored form table."""
    store = Store.temporary(spark)
    maintain.load_history(raw_matches(spark, data_dir), store)
    maintain.refresh_form(store)
    maintain.merge_updates(load_table(spark, data_dir, "result_updates"), store)
    return maintain.refresh_form(store)


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pool's selectable teams, numbered in name order."""
    return matches.team_list(ranked_matches(spark, data_dir))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five model features for each requested matchup of two distinct known teams."""
    requests_df = requests.deduplicate_requests(load_table(spark, data_dir, "matchups"))
    latest_form_df = materialize(latest_form(spark, data_dir))
    return features.matchup_features(requests_df, latest_form_df).select(
        "request_id", *FEATURES
    )


def frequent_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested matchups as candidates for precomputed predictions."""
    return requests.frequent_matchups(load_table(spark, data_dir, "matchups"))
