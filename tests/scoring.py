"""Assertion helpers for DataFrames of predicted probabilities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matchlytics.schemas import PROBABILITIES


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_probabilities(scored_pdf: pd.DataFrame) -> None:
    probs = scored_pdf[PROBABILITIES].to_numpy()
    assert len(probs) and (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1)


def assert_beats_constant_baseline(scored_pdf: pd.DataFrame, by: float) -> float:
    """Assert that log loss beats the best constant forecast by the fraction ``by``; return it."""
    assert_probabilities(scored_pdf)
    log_loss = -np.log(
        scored_pdf[PROBABILITIES].to_numpy()[
            np.arange(len(scored_pdf)), scored_pdf.result
        ]
    ).mean()
    class_priors = scored_pdf.result.value_counts(normalize=True)
    assert log_loss < (1 - by) * -(class_priors * np.log(class_priors)).sum()
    return log_loss
