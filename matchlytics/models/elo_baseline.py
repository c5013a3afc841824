"""A baseline outcome model that uses only the Elo gap, for benchmarking richer models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import round_rating, softmax
from matchlytics.functions.results import outcome_label
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.matches import (
    FIRST_YEAR,
    has_scores,
    is_since,
    filter_since_year,
)
from matchlytics.schemas import OUTCOMES, SCORES
from matchlytics.sources.scratch import materialize


def elo_baseline(
    results: DataFrame, from_year: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Predict matches since ``from_year`` with multinomial logistic regression on the Elo gap.

    The model is fitted on ``played`` matches from ``first_year`` up to but excluding ``from_year``.
    """
    ratings = elo_ratings(results, keep=["match_id", "match_date", *SCORES])
    gaps = materialize(
        filter_since_year(ratings, first_year).select(
            "match_id",
            is_since(from_year).alias("is_later"),
            has_scores().alias("played"),
            outcome_label(*SCORES).alias("result"),
            (F.col("home_elo") - F.col("away_elo")).alias("gap"),
        )
    )
    coefficients = _fit_coefficients(gaps.filter(F.col("played") & ~F.col("is_later")))
    logits = [intercept + slope * F.col("gap") for intercept, slope in coefficients]
    return gaps.filter("is_later").select(
        "match_id",
        "played",
        "result",
        round_rating("gap").alias("elo_gap"),
        *softmax(logits)
    )


def _fit_coefficients(training: DataFrame) -> list[tuple[float, float]]:
    """Fit the intercept and slope of each outcome's logit, or return zeros for empty input."""
    if training.isEmpty():
        return [(0.0, 0.0)] * len(OUTCOMES)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOMES)}}
    examples = training.select(
        F.col("result").cast("double").alias("label", metadata=label_metadata),
        array_to_vector(F.array("gap")).alias("features"),
    )
    model = LogisticRegression(family="multinomial", regParam=0.0, tol=1e-12).fit(
        examples
    )
    slopes = model.coefficientMatrix.toArray()[:, 0]
    return list(zip(model.interceptVector.toArray().tolist(), slopes.tolist()))
