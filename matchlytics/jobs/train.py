"""Fit, evaluate and save models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchlytics.jobs.prepare import MATCHES, TEAM_FEATURES
from matchlytics.models.boosting import Boosting
from matchlytics.models.elo_baseline import elo_baseline
from matchlytics.models.outcome import (
    OutcomeModel,
    fit_outcome_model,
    load_model,
    predict_proba,
    save_model,
)
from matchlytics.models.per_pool import fit_pool_models
from matchlytics.models.validation import tune_outcome_model, walk_forward_backtest
from matchlytics.operators.evaluation import (
    classification_report,
    forecast_scores,
    predict_outcome,
)
from matchlytics.operators.features import training_set
from matchlytics.operators.split import stratified_split
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.scaling.joins import hash_joins
from matchlytics.schemas import PROBABILITIES
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.store import Store

log = logging.getLogger(__name__)

MODEL = "model"
PREDICTIONS = "predictions"
TEST_SCORES = "test_scores"
TEST_CLASS_REPORT = "test_class_report"
TUNED_MODEL = "tuned_model"
BACKTEST_SCORES = "backtest_scores"
BASELINE_SCORES = "baseline_scores"
POOL_MODELS = "pool_models"


@dataclass(frozen=True)
class TrainReport:
    """Test set ``scores`` (row count, accuracy, log-loss) and classification report rows."""

    scores: dict
    classes: list[dict]


def load_training_set(store: Store) -> DataFrame:
    """Build and materialize one labelled row per match from the store's feature tables."""
    labelled = training_set(
        store.read(MATCHES), store.read(TEAM_FEATURES), on="match_id"
    )
    with hash_joins(store.spark):
        return materialize(labelled)


def load_saved_model(store: Store) -> OutcomeModel:
    """Load the model saved by the latest training run."""
    return load_model(store.spark, store.path(MODEL))


def train_model(store: Store, settings: Boosting = Boosting()) -> DataFrame:
    """Fit the model on 80% of the stored matches, save it, and return the train/test split."""
    split = stratified_split(load_training_set(store))
    save_model(
        fit_outcome_model(split.filter("NOT is_test"), settings), store.path(MODEL)
    )
    return split


def train_and_evaluate(store: Store, settings: Boosting = Boosting()) -> TrainReport:
    """Run ``train_model``, then write the saved model's predictions and test set scores."""
    with scratch_scope(store.spark):
        split = train_model(store, settings)
        predictions = predict_outcome(
            predict_proba(load_saved_model(store).in_bulk(), split)
        )
        columns = ["match_id", "result", "is_test", *PROBABILITIES, "prediction"]
        test_predictions = store.replace(
            PREDICTIONS, predictions.select(*columns)
        ).filter("is_test")
    (scores,), class_metrics = run_concurrently(
        store.spark,
        lambda: _write_report(store, TEST_SCORES, forecast_scores(test_predictions)),
        lambda: _write_report(
            store, TEST_CLASS_REPORT, classification_report(test_predictions)
        ),
    )
    return TrainReport(scores, class_metrics)


def tune_model(
    labelled: DataFrame, store: Store, **param_grid: Sequence[int]
) -> DataFrame:
    """Tune hyperparameters, save the best model with its settings, and return all scores."""
    scores, best_model = tune_outcome_model(labelled, **param_grid)
    save_model(best_model, store.path(TUNED_MODEL))
    log.info("Saved the best candidate: %s", best_model.settings)
    return scores


def backtest_model(labelled: DataFrame, store: Store) -> DataFrame:
    """Write the scores for each walk-forward test year, and return the predictions."""
    predictions = walk_forward_backtest(labelled)
    _write_report(store, BACKTEST_SCORES, forecast_scores(predictions, ["test_year"]))
    return predictions


def score_elo_baseline(results: DataFrame, store: Store, from_year: int) -> DataFrame:
    """Write the Elo baseline's scores on played test matches, and return its predictions."""
    predictions = elo_baseline(results, from_year)
    _write_report(store, BASELINE_SCORES, forecast_scores(predictions.filter("played")))
    return predictions.drop("played")


def train_pool_models(train_df: DataFrame, store: Store) -> DataFrame:
    """Fit and save one model per large pool plus a shared model, and return the saved table."""
    return store.replace(POOL_MODELS, fit_pool_models(train_df))


def _write_report(store: Store, name: str, lines: DataFrame) -> list[dict]:
    """Write and log a small report, and return its rows as dicts."""
    report = [row.asDict() for row in store.replace(name, lines).collect()]
    log.info("%s: %s", name, report)
    return report
