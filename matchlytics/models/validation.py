"""Out-of-sample validation and hyperparameter tuning for the outcome model.

``labelled`` has one row per match, with the five features and ``result``. It is scanned several
times, so it should be materialized.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.results import match_year
from matchlytics.models.boosting import Boosting, weighted_examples
from matchlytics.models.outcome import (
    OutcomeModel,
    choose_min_leaf,
    fit_outcome_model,
    predict_proba,
    staged_proba,
)
from matchlytics.operators.evaluation import forecast_scores
from matchlytics.operators.split import SEED, stratified_split
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.schemas import FEATURES, PROBABILITIES
from matchlytics.sources.scratch import materialize

# A backtest fits one model per year, so it uses fewer rounds, offset by a higher learning rate.
BACKTEST_SETTINGS = Boosting(rounds=50, rate=0.2)

_ROWS_PER_RING = 20_000


def walk_forward_backtest(
    labelled: DataFrame, n_years: int = 3, settings: Boosting = BACKTEST_SETTINGS
) -> DataFrame:
    """Predict each of the latest years with a model fitted on the ``n_train`` matches before it."""
    counts_by_year = dict(labelled.groupBy(match_year()).count().collect())

    def format_fold(scored: DataFrame, year: int) -> DataFrame:
        n_train = sum(
            n for train_year, n in counts_by_year.items() if train_year < year
        )
        fold_cols = F.lit(year).alias("test_year"), F.lit(n_train).cast("long").alias(
            "n_train"
        )
        return scored.select("match_id", *fold_cols, "result", *PROBABILITIES)

    def predict(year: int) -> DataFrame:
        model = fit_outcome_model(labelled.filter(match_year() < year), settings)
        return format_fold(
            predict_proba(model, labelled.filter(match_year() == year)), year
        )

    years = sorted(counts_by_year)[1:][-n_years:]
    if not years:
        placeholder_cols = dict.fromkeys(PROBABILITIES, F.lit(0.0))
        return format_fold(labelled.limit(0).withColumns(placeholder_cols), 0)
    predictions = run_concurrently(
        labelled.sparkSession, *(partial(predict, year) for year in years)
    )
    return materialize(reduce(DataFrame.union, predictions))


def tune_outcome_model(
    labelled: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    rounds: Sequence[int] = (50, 100, 200),
) -> tuple[DataFrame, OutcomeModel]:
    """Grid-search depth and rounds; return holdout scores and the model with the lowest log-loss.

    Each depth is fitted once, since a shorter ensemble is a prefix of a longer one; if a shorter
    one scores best, it is refitted. All candidates use the minimum leaf size that regular training
    would choose, which does not depend on the holdout set.
    """
    split = stratified_split(labelled)
    train = split.filter("NOT is_test")
    holdout = split.filter("is_test")
    if holdout.isEmpty():
        raise ValueError("There are too few matches to hold any out.")
    min_leaf = choose_min_leaf(weighted_examples(train))
    depth_settings = (
        Boosting(max(rounds), depth, min_leaf=min_leaf) for depth in depths
    )
    fit_jobs = (
        partial(fit_outcome_model, train, settings) for settings in depth_settings
    )
    models_by_depth = dict(
        zip(depths, run_concurrently(labelled.sparkSession, *fit_jobs))
    )

    param_cols = ["max_depth", "n_rounds"]
    scored = (
        staged_proba(model, holdout, rounds).withColumn("max_depth", F.lit(depth))
        for depth, model in models_by_depth.items()
    )
    scores = materialize(
        forecast_scores(reduce(DataFrame.union, scored), param_cols, "n_test")
    )
    best = scores.orderBy("log_loss", *param_cols).first()
    is_best = (F.col("max_depth") == best.max_depth) & (
        F.col("n_rounds") == best.n_rounds
    )
    n_train = F.lit(train.count()).cast("long").alias("n_train")
    report = scores.select(*param_cols, n_train, "n_test", "log_loss", "accuracy")
    report = report.withColumn("is_best", is_best)
    best_model = models_by_depth[best.max_depth]
    if best.n_rounds < best_model.settings.rounds:
        best_model = fit_outcome_model(
            train, replace(best_model.settings, rounds=best.n_rounds)
        )
    return report, best_model


def with_permuted_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``donor`` struct holding another row's features, using each row exactly once.

    Rows are hashed into buckets, and features are shifted cyclically within each bucket. This
    gives a random permutation of all rows with one shuffle and no global sort.
    """
    n_buckets = max(1, math.ceil(df.count() / _ROWS_PER_RING))
    hashed = df.withColumn("ticket", F.xxhash64(F.lit(f"donor {seed}"), "match_id"))
    window = Window.partitionBy(F.pmod("ticket", F.lit(n_buckets))).orderBy("ticket")
    features = F.struct(*FEATURES)
    permuted = F.coalesce(F.lead(features).over(window), F.first(features).over(window))
    return hashed.withColumn("donor", permuted).drop("ticket")


def feature_importance(
    model: OutcomeModel, holdout: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute permutation importance: holdout log-loss with one feature permuted at a time."""
    feature = F.col("feature")
    permuted_cols = {
        name: F.when(feature == name, F.col("donor")[name]).otherwise(F.col(name))
        for name in FEATURES
    }
    trials = with_permuted_features(holdout, seed).withColumn(
        "feature", F.explode(F.lit([None, *FEATURES]))
    )
    scored = predict_proba(model.in_bulk(), trials.withColumns(permuted_cols))
    losses = forecast_scores(scored, ["feature"], "n_test")

    # Only six rows remain, one per trial. They share ``n_test``, so the window spans them all.
    window = Window.partitionBy("n_test")
    baseline_loss = F.max(F.when(feature.isNull(), F.col("log_loss"))).over(window)
    rank = F.row_number().over(window.orderBy(F.desc("shuffled_log_loss"), "feature"))
    return (
        losses.select(
            "feature", "n_test", baseline_loss.alias("base_log_loss"), "log_loss"
        )
        .withColumnRenamed("log_loss", "shuffled_log_loss")
        .filter(feature.isNotNull())
        .withColumn("place", rank)
    )
