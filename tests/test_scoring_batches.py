"""Tests that batch scoring bins features once per batch rather than once per chunk."""

from unittest.mock import Mock

import numpy as np
import pandas as pd

from matchlytics.models import leaf_lookup


def test_features_are_binned_once_per_batch(monkeypatch):
    stump = "If (feature 0 <= 0.5) Predict: -1.0 Else (feature 0 > 0.5) Predict: 2.0 "
    lookup = leaf_lookup.leaf_lookup(
        [Mock(toDebugString=stump * 200, treeWeights=[0.5] * 200)]
    )
    mock_functions = Mock()
    spy_searchsorted = Mock(wraps=np.searchsorted)
    monkeypatch.setattr(leaf_lookup, "F", mock_functions)
    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    lookup.margins(["x"], ["margin"])
    score_batches = mock_functions.pandas_udf.call_args.args[0]
    (scored,) = score_batches([pd.DataFrame({"x": [0.0, 0.5, 1.0] * 400})])
    assert (
        scored.margin.tolist() == [-100, -100, 200] * 400
        and spy_searchsorted.call_count == 1
    )
