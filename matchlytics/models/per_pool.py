"""A separate outcome model for each large pool, with a shared fallback for the rest.

The models use linear discriminant analysis (LDA). Its sufficient statistics are sums and sums of
products, so one aggregation fits all models, regardless of the number or size of the pools.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.probability import softmax
from matchlytics.operators.features import assemble_features
from matchlytics.schemas import FEATURES, OUTCOMES, POOL
from matchlytics.sources.tables import scan_table

MIN_POOL_MATCHES = 500

# The inputs are an intercept term followed by the five features.
_INPUT_DIM = len(FEATURES) + 1
_INPUTS = [f"x_{index}" for index in range(_INPUT_DIM)]


def _signed_log(value: Column) -> Column:
    """Apply a monotonic signed log transform, clipped to [-32, 32]."""
    return F.signum(value) * F.least(F.log1p(F.abs(value)), F.lit(32.0))


def _with_inputs(df: DataFrame) -> DataFrame:
    """Add the model inputs, log-scaling features so outliers do not dominate the linear model."""
    return df.withColumns(
        dict(zip(_INPUTS, [F.lit(1.0), *map(_signed_log, assemble_features())]))
    )


def fit_pool_models(train: DataFrame, min_matches: int = MIN_POOL_MATCHES) -> DataFrame:
    """Fit one row of ``weights`` per pool with enough matches, plus a shared row (null pool)."""
    terms = [
        *(f"if(result = {result}, {x}, 0)" for result in OUTCOMES for x in _INPUTS),
        *(f"{a} * {b}" for a, b in combinations_with_replacement(_INPUTS[1:], 2)),
    ]
    pool_sums = (
        F.expr(f"sum({term}) AS sum_{index}") for index, term in enumerate(terms)
    )
    totals_sql = ", ".join(f"sum(sum_{index})" for index in range(len(terms)))
    return (
        _with_inputs(train)
        .groupBy(*POOL)
        .agg(F.count("*").alias("n"), *pool_sums)
        .rollup(*POOL)
        .agg(F.sum("n").alias("n_train"), F.expr(f"array({totals_sql}) AS sums"))
        .where(F.isnull("pool_id") | (F.col("n_train") >= min_matches))
        .withColumn(
            "weights", F.pandas_udf(_fit_discriminants, "array<double>")("sums")
        )
        .drop("sums")
    )


def _fit_discriminants(sums: pd.Series) -> pd.Series:
    return sums.map(_fit_discriminant)


def _fit_discriminant(sums: np.ndarray) -> np.ndarray:
    """Fit per-class LDA weights. One pseudo-observation per class and feature keeps them finite."""
    class_sums, cross_products = np.split(sums, [len(OUTCOMES) * _INPUT_DIM])
    class_sums = class_sums.reshape(len(OUTCOMES), _INPUT_DIM)
    counts = class_sums[:, :1]
    totals = class_sums[:, 1:]
    scatter = np.zeros((len(FEATURES), len(FEATURES)))
    scatter[np.triu_indices_from(scatter)] = cross_products
    scatter += np.triu(scatter, 1).T - totals.T @ (totals / np.maximum(counts, 1))

    means = (totals + totals.sum(axis=0) / counts.sum()) / (counts + 1)
    covariance = (scatter + np.eye(len(FEATURES))) / counts.sum()
    coefficients = np.linalg.solve(covariance, means.T).T
    intercepts = (
        np.log(counts + 1) - (coefficients * means).sum(axis=1, keepdims=True) / 2
    )
    return np.hstack([intercepts, coefficients]).ravel()


def load_pool_models(
    spark: SparkSession, path: str, pool_id: int | None = None
) -> DataFrame:
    """Load all saved models, or only the model for ``pool_id`` and the shared fallback."""
    models = scan_table(spark, path)
    if pool_id is None:
        return models
    return models.where(F.isnull("pool_id") | (F.col("pool_id") == pool_id))


def predict_by_pool(models: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``model_scope``, ``n_train`` and probabilities from the pool or shared fallback model."""
    shared_model = (
        models.where(F.isnull("pool_id")).select("n_train", "weights").first()
    )
    shared_n_train, shared_weights = shared_model or (
        0,
        [0.0] * len(OUTCOMES) * _INPUT_DIM,
    )

    def score_expr(result: int) -> Column:
        terms = (
            f"weights[{index}] * {x}"
            for index, x in enumerate(_INPUTS, result * _INPUT_DIM)
        )
        return F.expr(" + ".join(terms))

    scores = {f"score_{result}": score_expr(result) for result in OUTCOMES}
    model_cols = {
        "model_scope": F.when(F.isnull("weights"), "shared").otherwise("pool"),
        "n_train": F.coalesce("n_train", F.lit(shared_n_train)),
        "weights": F.coalesce("weights", F.lit(shared_weights)),
    }
    return (
        _with_inputs(features.join(models, POOL, "left").withColumns(model_cols))
        .withColumns(scores)
        .select(
            *features.columns,
            "model_scope",
            "n_train",
            *softmax(list(map(F.col, scores))),
        )
    )
