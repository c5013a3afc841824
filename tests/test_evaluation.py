"""Test the holdout split, forecast metrics and recalibration."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.functions.probability import percent_text
from matchlytics.models.recalibration import recalibrate_forecasters
from matchlytics.operators import evaluation, split
from matchlytics.plans import features, forecasters
from matchlytics.plans.inputs import scored_tips
from matchlytics.schemas import PROBABILITIES
from tests.compare import assert_same_rows, to_sorted_rows

SCORED_SCHEMA = (
    "forecaster string, result int, p_away double, p_draw double, p_home double"
)


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (2, 0.2, 0.3, 0.5),
        (0, 0.6, 0.3, 0.1),
        (1, 0.25, 0.25, 0.5),
        (2, 0.4, 0.2, 0.4),
    ]
    scored_df = spark.createDataFrame([("a", *row) for row in rows], SCORED_SCHEMA)
    assert [
        row.prediction for row in evaluation.predict_outcome(scored_df).collect()
    ] == [2, 0, 2, 0]
    assert_same_rows(
        evaluation.forecast_scores(scored_df), [(4, 0.5, 0.876639)], tolerance=1e-6
    )
    expected_report = [
        ("0", 0.5, 1.0, 2 / 3, 1),
        ("1", 0.0, 0.0, 0.0, 1),
        ("2", 0.5, 0.5, 0.5, 2),
        ("macro", 1 / 3, 0.5, 7 / 18, 4),
        ("weighted", 3 / 8, 0.5, 5 / 12, 4),
    ]
    assert_same_rows(evaluation.classification_report(scored_df), expected_report)


def test_percent_text_rounds_half_to_even_at_one_decimal(spark):
    formatted_df = spark.range(10_001).select("id", percent_text(F.col("id") / 10_000))
    assert_same_rows(
        formatted_df, [(n, f"{Decimal(n) / 100:.1f}%") for n in range(10_001)]
    )


@pytest.mark.parametrize("listed", [4096, 1])
def test_split_holds_out_lowest_hashes_per_class(spark, monkeypatch, listed):
    monkeypatch.setattr(split, "_MAX_LISTED", listed)
    labelled_df = spark.range(9010).selectExpr(
        "id AS match_id",
        "CASE WHEN id < 2 THEN 0 WHEN id < 10 THEN 1 ELSE 2 END AS result",
    )
    hash_col = F.xxhash64(F.lit(42), "match_id")
    split_df = split.stratified_split(labelled_df.repartition(3)).orderBy(hash_col)
    flags = split_df.toArrow().to_pandas().groupby("result").is_test.agg(list).tolist()
    assert flags == [
        [True] * k + [False] * (n - k) for k, n in [(0, 2), (2, 8), (1800, 9000)]
    ]


def test_split_is_independent_of_id_order_and_varies_with_seed(spark, data_root):
    split_df = features.stratified_split(spark, f"{data_root}/sf0.01")
    fractions_df = split_df.groupBy(F.expr("match_id div 2000")).agg(
        F.avg(F.expr("int(is_test)"))
    )
    assert all(abs(fraction - 0.2) < 0.04 for _, fraction in fractions_df.collect())
    assert to_sorted_rows(
        split.stratified_split(split_df.drop("is_test"), seed=7)
    ) != to_sorted_rows(split_df)


def test_recalibration_matches_ternary_search(spark, mixed_dir):
    expected = []
    for forecaster, tips_pdf in (
        scored_tips(spark, mixed_dir).toArrow().to_pandas().groupby("forecaster")
    ):
        probs = np.maximum(tips_pdf[PROBABILITIES].to_numpy(), 0.001)
        label_probs = probs[np.arange(len(tips_pdf)), tips_pdf.result]

        def log_loss(sharpness, probs=probs, label_probs=label_probs):
            return float(
                -np.log(label_probs**sharpness / (probs**sharpness).sum(axis=1)).mean()
            )

        low, high = 0.1, 10.0
        for _ in range(80):
            a, b = (2 * low + high) / 3, (low + 2 * high) / 3
            low, high = (low, b) if log_loss(a) < log_loss(b) else (a, high)
        expected.append((forecaster, len(tips_pdf), low, log_loss(1), log_loss(low)))
    assert_same_rows(
        forecasters.recalibrate_forecasters(spark, mixed_dir), expected, 1e-6
    )


def test_sharpness_of_uniform_perfect_and_always_wrong_forecasters(spark):
    tips = [
        ("flat", 0, 0.3, 0.3, 0.3),
        ("right", 2, 0.0, 0.0, 1.0),
        ("wrong", 0, 0.0, 0.0, 1.0),
    ]
    recalibrated_df = recalibrate_forecasters(
        spark.createDataFrame(tips, SCORED_SCHEMA)
    )
    expected = [("flat", 1.0), ("right", 10.0), ("wrong", 0.1)]
    assert_same_rows(recalibrated_df.select("forecaster", "sharpness"), expected)
