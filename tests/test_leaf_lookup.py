"""Tests for bulk scoring against MLlib's traversal of the same trees, on synthetic matches."""

import numpy as np
import pandas as pd
import pytest

from matchlytics.models.boosting import Boosting
from matchlytics.models.outcome import fit_outcome_model, predict_proba
from matchlytics.schemas import FEATURES, PROBABILITIES
from tests.scoring import to_pandas


@pytest.fixture(scope="module")
def matches(spark):
    rng = np.random.default_rng(5)
    x = pd.DataFrame(rng.integers(-9, 10, (3000, 5)).astype(float), columns=FEATURES)
    result = np.digitize(x.sum(axis=1) + rng.normal(0, 9, len(x)), [-5, 5])
    x.loc[(result == 2) & (rng.random(len(x)) < 0.2), "rank_gap"] = np.nan
    return spark.createDataFrame(x.assign(result=result))


@pytest.fixture(scope="module")
def asked(spark):
    """Return duplicated rows with values on or between split thresholds, missing or infinite."""
    values = [*(i / 2 for i in range(-20, 21)), None, np.nan, np.inf, -np.inf, -0.0]
    indices = np.random.default_rng(6).integers(len(values), size=(500, 5))
    rows = [[values[i] for i in row] for row in indices]
    return spark.createDataFrame(
        rows + rows[::-1], ", ".join(f"{x} double" for x in FEATURES)
    )


@pytest.mark.parametrize(
    ("n_rows", "depth"), [(0, 4), (3000, 3), (3000, 4), (3000, 6), (3000, 8)]
)
def test_bulk_probabilities_match_mllib_and_are_equal_for_duplicates(
    matches, asked, n_rows, depth
):
    model = fit_outcome_model(matches.limit(n_rows), Boosting(12, depth, min_leaf=1))
    bulk_model = model.in_bulk()
    assert (bulk_model.lookup is None) == (depth == 8)
    expected, actual = (
        to_pandas(predict_proba(scorer, asked)) for scorer in (model, bulk_model)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-14)
    probs = actual[PROBABILITIES].to_numpy()
    assert (probs == probs[::-1]).all()
    assert not predict_proba(bulk_model, asked.where("home_form = 99")).collect()
