"""Queries for model training, validation and inference."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs import forecast, train
from matchlytics.models import forecasts, validation
from matchlytics.models.elo_baseline import elo_baseline
from matchlytics.models.expected_goals import expected_goals
from matchlytics.models.lift import lift_over_elo
from matchlytics.models.per_pool import predict_by_pool
from matchlytics.operators import group_stage
from matchlytics.operators.features import matchup_features
from matchlytics.operators.matches import is_since
from matchlytics.operators.requests import deduplicate_requests
from matchlytics.operators.split import stratified_split
from matchlytics.operators.tips import outcome_breakdown
from matchlytics.plans.inputs import (
    evaluated_store,
    labelled_matches,
    raw_matches,
    trained_store,
)
from matchlytics.schemas import PROBABILITIES
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table

# Cutoff for time-based train/test splits: models are trained on matches before this year.
FIRST_TEST_YEAR = 2022

# Matches without scores on or after this date are upcoming fixtures rather than abandoned.
FIXTURES_FROM = datetime.date(2026, 6, 1)


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, fit, save and evaluate the outcome model; return one prediction per match."""
    return evaluated_store(spark, data_dir).read(train.PREDICTIONS)


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome probabilities or a rejection reason for each matchup request."""
    matchups = load_table(spark, data_dir, "matchups")
    return forecast.answer_matchups(matchups, trained_store(spark, data_dir))


def matchup_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each scored request into three labelled outcome rows with formatted percentages."""
    predictions = predict_matchups(spark, data_dir).filter("status = 'ok'")
    return outcome_breakdown(predictions).select(
        "request_id", "outcome_no", "outcome", "probability", "percent_text"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the predicted probabilities of each valid request."""
    store = trained_store(spark, data_dir)
    matchups = deduplicate_requests(load_table(spark, data_dir, "matchups"))
    features = matchup_features(matchups, forecast.read_latest_form(store))
    return forecasts.explain_predictions(train.load_saved_model(store), features)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance as the increase in test log-loss."""
    store = trained_store(spark, data_dir)
    test_set = stratified_split(train.load_training_set(store)).filter("is_test")
    return validation.feature_importance(train.load_saved_model(store), test_set)


def tune_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine combinations of tree depth and boosting rounds; return held-out metrics."""
    return train.tune_model(labelled_matches(spark, data_dir), Store.temporary(spark))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the last three years with a model trained on the preceding years."""
    return train.backtest_model(
        labelled_matches(spark, data_dir), Store.temporary(spark)
    )


def per_pool_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period matches with per-pool models, falling back to the shared model."""
    labelled = labelled_matches(spark, data_dir)
    is_test = is_since(FIRST_TEST_YEAR)
    models = train.train_pool_models(labelled.filter(~is_test), Store.temporary(spark))
    return predict_by_pool(models, labelled.filter(is_test)).select(
        "match_id", "pool_id", "model_scope", "n_train", "result", *PROBABILITIES
    )


def elo_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period matches using only the Elo rating difference."""
    results = raw_matches(spark, data_dir)
    return train.score_elo_baseline(results, Store.temporary(spark), FIRST_TEST_YEAR)


def model_lift_over_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome model's test-period log-loss improvement over the Elo baseline."""
    return lift_over_elo(raw_matches(spark, data_dir), FIRST_TEST_YEAR)


def group_stage_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's expected points and top-two finish probabilities in unfinished groups."""
    results = raw_matches(spark, data_dir)
    baseline = elo_baseline(results, FIRST_TEST_YEAR)
    return group_stage.group_stage_odds(results, baseline, FIXTURES_FROM)


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home and away expected goals for test-period matches."""
    return expected_goals(raw_matches(spark, data_dir), FIRST_TEST_YEAR)
