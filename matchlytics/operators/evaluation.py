"""Evaluation metrics for three-way forecasts.

``forecasts`` rows have the actual ``result`` alongside ``p_away``, ``p_draw`` and ``p_home``. Every
metric is a single aggregation, overall or grouped by ``group_cols``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import most_likely_outcome, row_log_loss
from matchlytics.schemas import OUTCOMES, PROBABILITIES

_CLASS_METRICS = {
    "precision_score": "try_divide(hits, calls)",
    "recall_score": "try_divide(hits, support)",
    "f1_score": "try_divide(2 * hits, calls + support)",
}


def predict_outcome(forecasts: DataFrame) -> DataFrame:
    """Add ``prediction``: the most likely outcome, breaking ties by the lowest label."""
    return forecasts.withColumn("prediction", most_likely_outcome())


def is_correct() -> Column:
    """Return whether a row's most likely outcome equals its actual result."""
    return most_likely_outcome() == F.col("result")


def accuracy() -> Column:
    """Return an aggregate for the fraction of rows predicted correctly."""
    return F.avg(is_correct().cast("double")).alias("accuracy")


def log_loss() -> Column:
    """Return an aggregate for the mean negative natural log of the actual result's probability."""
    return F.avg(row_log_loss("result")).alias("log_loss")


def forecast_scores(
    forecasts: DataFrame, group_cols: Sequence[str] = (), count_col: str = "n"
) -> DataFrame:
    """Compute the forecast count, accuracy and log-loss."""
    return forecasts.groupBy(*group_cols).agg(
        F.count("*").alias(count_col), accuracy(), log_loss()
    )


def classification_report(
    forecasts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus ``macro`` and ``weighted`` means.

    A metric with a zero denominator is 0.
    """
    count_structs = ", ".join(
        f"""struct('{outcome}' AS label,
                   count_if(result = {outcome}) AS support,
                   count_if(prediction = {outcome}) AS calls,
                   count_if(result = {outcome} AND prediction = {outcome}) AS hits)"""
        for outcome in OUTCOMES
    )
    class_counts = (
        predict_outcome(forecasts)
        .groupBy(*group_cols)
        .agg(F.expr(f"array({count_structs}) AS classes"))
    )
    # Each report row is a weighted mean of class metrics: one class, equal weights, or by support.
    stack_expr = (
        "stack(3, label, 1L, 'macro', 1L, 'weighted', support) AS (line, weight)"
    )
    weighted_means = (
        F.expr(
            f"coalesce(try_divide(sum(weight * {metric_expr}), sum(weight)), 0) AS {name}"
        )
        for name, metric_expr in _CLASS_METRICS.items()
    )
    return (
        class_counts.selectExpr(*group_cols, "inline(classes)")
        .selectExpr("*", stack_expr)
        .groupBy(*group_cols, F.col("line").alias("label"))
        .agg(*weighted_means, F.sum("support").alias("support"))
    )


def calibration(
    forecasts: DataFrame, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute each outcome's observed frequency per bin of predicted probability."""
    outcome_probs = forecasts.select(
        *group_cols,
        "result",
        F.posexplode(F.array(*PROBABILITIES)).alias("outcome", "p"),
    )
    bin_index = (
        F.least(F.floor(F.col("p") * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("band")
    )
    return outcome_probs.groupBy(*group_cols, "outcome", bin_index).agg(
        F.count("*").alias("n_claims"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("outcome") == F.col("result")).cast("double")).alias(
            "observed_rate"
        ),
    )
