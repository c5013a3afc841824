"""Test the scoring cost of prediction explanations on synthetic matches."""

import numpy as np

from matchlytics.models import forecasts
from matchlytics.models.boosting import Boosting
from matchlytics.models.outcome import fit_outcome_model, predict_proba
from matchlytics.schemas import FEATURES
from tests.scoring import to_pandas


def test_similar_inputs_reuse_scores_for_shared_feature_combinations(
    spark, monkeypatch
):
    feature_exprs = (
        f"double(id div {4**i} % 4) AS {name}" for i, name in enumerate(FEATURES)
    )
    matches_df = spark.range(4**5).selectExpr(
        "id AS match_id", *feature_exprs, "int(id % 16 % 3) AS result"
    )
    matches_df = matches_df.replace(3.0, None, ["rank_gap"])
    model = fit_outcome_model(matches_df, Boosting(2, min_leaf=10))
    scored_counts = []

    def spy_predict_proba(fitted_model, combinations_df):
        scored_counts.append(combinations_df.count())
        return predict_proba(fitted_model, combinations_df)

    monkeypatch.setattr(forecasts, "predict_proba", spy_predict_proba)
    explanations = to_pandas(forecasts.explain_predictions(model, matches_df)).groupby(
        "match_id"
    )
    assert 4**5 < sum(scored_counts) < 8 * 4**5
    scored_pdf = to_pandas(predict_proba(model, matches_df)).sort_values("match_id")
    assert np.allclose(
        explanations.base_p_home.first() + explanations.p_home_effect.sum(),
        scored_pdf.p_home,
    )
