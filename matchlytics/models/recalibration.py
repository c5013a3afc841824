"""Measure each forecaster's over- or under-confidence using temperature scaling.

A tip is recalibrated by raising its probabilities to the power ``sharpness`` (the inverse
temperature) and normalising them to sum to 1. A forecaster's log-loss is a smooth function of the
sharpness, so its values at a few dozen Chebyshev nodes determine it to about ten digits. One
aggregation computes those values, and minimising their interpolant avoids rescanning the tips at
every step of a search.
"""

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import probability_of
from matchlytics.schemas import OUTCOMES

# Probabilities are clipped to this floor; sharpness lies in [1 / _MAX_SHARPNESS, _MAX_SHARPNESS].
_MIN_PROBABILITY = 0.001
_MAX_SHARPNESS = 10.0

# Trial sharpness values are _MAX_SHARPNESS ** node. The middle node, 0, leaves the tip unchanged.
_CHEBYSHEV_NODES = chebyshev.chebpts1(49)


def recalibrate_forecasters(settled_tips: DataFrame) -> DataFrame:
    """Return each forecaster's optimal ``sharpness`` and log-loss before and after applying it."""

    def log_prob(offset: int) -> Column:
        outcome = (F.col("result") + offset) % len(OUTCOMES)
        return F.log(F.greatest(probability_of(outcome), F.lit(_MIN_PROBABILITY)))

    # Log odds of the other two outcomes relative to the observed outcome.
    a, b = F.col("a"), F.col("b")
    tips = settled_tips.withColumns(
        {"a": log_prob(1) - log_prob(0), "b": log_prob(2) - log_prob(0)}
    )

    def loss_gradient(sharpness: float) -> Column:
        odds_a = F.exp(sharpness * a)
        odds_b = F.exp(sharpness * b)
        return F.avg((a * odds_a + b * odds_b) / (1 + odds_a + odds_b))

    losses = (
        F.expr(f"avg(log1p(exp({trial}D * a) + exp({trial}D * b)))")
        for trial in _MAX_SHARPNESS**_CHEBYSHEV_NODES
    )
    curves = tips.groupBy("forecaster").agg(
        F.count("*").alias("n_tips"),
        F.array(*losses).alias("losses"),
        loss_gradient(1 / _MAX_SHARPNESS).alias("first_slope"),
        loss_gradient(_MAX_SHARPNESS).alias("last_slope"),
    )
    minimize_udf = F.pandas_udf(_minimize_losses, "sharpness double, loss double")
    return curves.withColumn(
        "best", minimize_udf("losses", "first_slope", "last_slope")
    ).select(
        "forecaster",
        "n_tips",
        "best.sharpness",
        F.col("losses")[len(_CHEBYSHEV_NODES) // 2].alias("log_loss_before"),
        F.col("best.loss").alias("log_loss_after"),
    )


def _minimize_losses(
    losses: pd.Series, first_slope: pd.Series, last_slope: pd.Series
) -> pd.DataFrame:
    minima = map(_minimize_loss, losses, first_slope, last_slope)
    return pd.DataFrame(minima, columns=["sharpness", "loss"])


def _minimize_loss(
    losses: np.ndarray, first_slope: float, last_slope: float
) -> tuple[float, float]:
    """Return the optimal sharpness and its loss.

    The loss is convex, so its exact slopes at the bounds show whether the minimum is at a bound.
    An interior minimum is found by bisection.
    """
    curve = chebyshev.Chebyshev(
        chebyshev.chebfit(_CHEBYSHEV_NODES, losses, len(_CHEBYSHEV_NODES) - 1)
    )
    if first_slope == last_slope == 0:
        exponent = 0.0
    elif first_slope >= 0:
        exponent = -1.0
    elif last_slope <= 0:
        exponent = 1.0
    else:
        exponent, derivative = 0.0, curve.deriv()
        for iteration in range(1, 48):
            exponent -= np.sign(derivative(exponent)) / 2**iteration
    return _MAX_SHARPNESS**exponent, max(curve(exponent), 0.0)
