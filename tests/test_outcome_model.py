"""Tests for training, saving and scoring the gradient-boosted outcome model."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from matchlytics.jobs import forecast, train
from matchlytics.models import forecasts, outcome, validation
from matchlytics.models.boosting import Boosting, weighted_examples
from matchlytics.models.outcome import (
    fit_outcome_model,
    load_model,
    predict_proba,
    save_model,
)
from matchlytics.operators.evaluation import forecast_scores, log_loss
from matchlytics.operators.features import assemble_features, check_matchups
from matchlytics.operators.knockout import STAGES
from matchlytics.operators.split import stratified_split
from matchlytics.plans import inputs, models, steps
from matchlytics.plans.brackets_sql import ENTRANT_FORM
from matchlytics.scaling import joins
from matchlytics.schemas import FEATURES, PROBABILITIES
from matchlytics.sources import folders
from matchlytics.sources.tables import load_table
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.scoring import (
    assert_beats_constant_baseline,
    assert_probabilities,
    to_pandas,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def trained(spark, folder):
    store = inputs.feature_store(spark, folder)
    train.train_and_evaluate(store)
    return store


@pytest.fixture(scope="module")
def model(trained):
    return train.load_saved_model(trained)


@pytest.fixture(scope="module")
def split(trained):
    return stratified_split(train.load_training_set(trained))


@pytest.fixture(scope="module")
def stopped_at(split, model):
    """Return a function that refits the model with a given number of boosting rounds."""
    train_df = split.where("NOT is_test")
    return lambda rounds: fit_outcome_model(
        train_df, replace(model.settings, rounds=rounds)
    )


def test_trees_learn_narrow_feature_ranges(spark):
    x = np.random.default_rng(0).integers(0, [200, 16, 16, 60, 60], (4000, 5)) / [
        1,
        5,
        5,
        5,
        5,
    ]
    labels = np.select([x[:, 1] == 1.4, (x[:, 0] >= 190) & (x[:, 0] <= 196)], [2, 1], 0)
    df = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES).assign(result=labels))
    full_model = fit_outcome_model(df.repartition(3), Boosting(rounds=4, rate=0.3))
    scored = to_pandas(predict_proba(full_model, df))
    assert (scored[PROBABILITIES].to_numpy().argmax(axis=1) == labels).all()

    two_round_model = fit_outcome_model(df, replace(full_model.settings, rounds=2))
    stages_df = outcome.staged_proba(full_model, df, [4, 2, 2])
    for fitted in (two_round_model, full_model):
        stage_df = stages_df.where(F.col("n_rounds") == fitted.settings.rounds).drop(
            "n_rounds"
        )
        assert_same_rows(stage_df, predict_proba(fitted, df))
    with pytest.raises(ValueError, match="has 4 rounds"):
        outcome.staged_proba(full_model, df, [5])
    subsampled = fit_outcome_model(df, Boosting(rounds=2, max_rows=2000))
    predicted = (
        to_pandas(predict_proba(subsampled, df))[PROBABILITIES]
        .to_numpy()
        .argmax(axis=1)
    )
    assert (predicted == labels).mean() > 0.99


def create_rank_gap_matches(spark, gaps_and_results):
    """Create matches from (rank gap, result) pairs, holding all other features constant."""
    rows = [(match_id, *match) for match_id, match in enumerate(gaps_and_results)]
    df = spark.createDataFrame(rows, "match_id long, rank_gap double, result int")
    return df.withColumns({name: F.lit(1.0) for name in FEATURES[1:]})


# A team ranked more than ten places higher wins; all other matches are draws.
RANK_GAP_SAMPLES = [
    (float(gap), 1 + (gap > 10) - (gap < -10)) for gap in range(-30, 31)
] * 4


@pytest.mark.parametrize(
    ("result", "like_gap"), [(0, -20.0), (1, 0.0), (2, 20.0), (None, 0.0)]
)
def test_missing_ranks_follow_learned_default_direction(spark, result, like_gap):
    # There are fewer unranked rows than min_leaf, so every split must group them with ranked rows.
    unranked = [] if result is None else [(None, result), (math.nan, result)] * 10
    fitted = fit_outcome_model(
        create_rank_gap_matches(spark, RANK_GAP_SAMPLES + unranked),
        Boosting(2, 2, min_leaf=50),
    )
    test_df = create_rank_gap_matches(
        spark, [(gap, None) for gap in (None, math.nan, like_gap)]
    )
    probs = to_pandas(predict_proba(fitted, test_df))[PROBABILITIES].to_numpy()
    assert (probs[0] == probs[1]).all()
    # Allow a tolerance: later splits can pick up small differences caused by pseudo-observations.
    assert np.allclose(probs[0], probs[2], atol=1e-4)
    assert probs[0].argmax() == (1 if result is None else result)


def test_missing_value_directions_are_saved_listed_and_explained(spark, tmp_path):
    path = str(tmp_path / "model")
    train_df = create_rank_gap_matches(spark, RANK_GAP_SAMPLES + [(None, 2)] * 20)
    save_model(fit_outcome_model(train_df, Boosting(2, 2, min_leaf=50)), path)
    loaded = load_model(spark, path)
    test_df = create_rank_gap_matches(
        spark, [(gap, None) for gap in (None, math.nan, 0.0, math.inf, -math.inf)]
    )
    scored = to_pandas(predict_proba(loaded, test_df))
    assert scored[PROBABILITIES].to_numpy().argmax(axis=1).tolist() == [2, 2, 1, 2, 0]
    assert to_pandas(PipelineModel.load(path).transform(test_df)).equals(scored)

    nodes_df = outcome.saved_trees(spark, path)
    root = nodes_df.where("ensemble = 'p_home' AND tree_no = 0 AND node_no = 0").first()
    assert (root.feature, root.threshold, root.missing_node) == (
        "rank_gap",
        10.5,
        root.right_node,
    )

    by_match = to_pandas(forecasts.explain_predictions(loaded, test_df)).groupby(
        "match_id"
    )
    assert np.allclose(
        by_match.base_p_home.first() + by_match.p_home_effect.sum(), scored.p_home
    )


def test_holdout_log_loss_beats_baseline_and_is_reported(trained):
    scored = to_pandas(trained.read(train.PREDICTIONS))
    assert_probabilities(scored)
    assert scored.match_id.is_unique
    assert (scored.prediction == scored[PROBABILITIES].to_numpy().argmax(axis=1)).all()
    for _, test_flags in scored.groupby("result").is_test:
        assert test_flags.sum() == round(len(test_flags) / 5)
    loss = assert_beats_constant_baseline(scored[scored.is_test], by=0.03)
    assert trained.read(train.TEST_SCORES).first().log_loss == pytest.approx(loss)
    assert trained.read(train.TEST_CLASS_REPORT).count() == 5


def test_save_model_overwrites_only_on_success(
    spark, split, model, stopped_at, tmp_path, monkeypatch
):
    replacement = stopped_at(20)
    path = str(tmp_path / "model")
    save_model(stopped_at(1), path)
    save_model(replacement, path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "write_note", lambda *_: 1 / 0)
        save_model(stopped_at(2), path)
    loaded = load_model(spark, path)
    assert loaded.typical == replacement.typical and model.settings.min_leaf
    assert loaded.settings == Boosting(rounds=20, min_leaf=model.settings.min_leaf)

    test_df = split.where("is_test")
    expected, actual = (
        to_pandas(predict_proba(m, test_df)) for m in (replacement, loaded)
    )
    assert expected.equals(actual)
    assert_beats_constant_baseline(expected, by=0.03)


def test_saved_model_loads_as_spark_ml_pipeline(trained, split, model):
    test_df = split.where("is_test")
    assert test_df.where("rank_gap IS NULL").count()
    pipeline = PipelineModel.load(trained.path(train.MODEL))
    assert to_pandas(pipeline.transform(test_df)).equals(
        to_pandas(predict_proba(model, test_df))
    )


def test_validation_chooses_small_leaves_for_rare_patterns_and_large_leaves_for_noise(
    spark,
):
    rng = np.random.default_rng(1)
    x = pd.DataFrame(rng.random((3600, 5)), columns=FEATURES)
    rare_pattern_labels = np.select(
        [x.rank_gap > 0.985, x.home_form < 0.015], [2, 1], 0
    )
    min_leaf_sizes = [
        outcome.choose_min_leaf(
            weighted_examples(spark.createDataFrame(x.assign(result=labels))),
            Boosting(30),
        )
        for labels in (rare_pattern_labels, rng.integers(0, 3, len(x)))
    ]
    assert min_leaf_sizes == [31, 481]


def test_valid_matchups_are_deduplicated_before_scoring(
    spark, folder, trained, model, monkeypatch, limit_groups
):
    requests_df = load_table(spark, folder, "matchups")
    form_df = forecast.read_latest_form(trained)
    expected = to_pandas(predict_proba(model, check_matchups(requests_df, form_df)))
    is_valid = expected.status == "ok"
    scored_counts = []
    expected.loc[~is_valid, PROBABILITIES] = np.nan

    def spy_predict_proba(fitted, df):
        scored_counts.append(df.count())
        return predict_proba(fitted, df)

    monkeypatch.setattr(forecasts, "predict_proba", spy_predict_proba)
    limit_groups(10)
    for broadcast_limit in (joins.MAX_BROADCAST_ROWS, 100):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
        actual = to_pandas(forecasts.predict_matchups(model, requests_df, form_df))
        ordered = (
            pdf.sort_values("request_id", ignore_index=True)
            for pdf in (actual, expected)
        )
        pd.testing.assert_frame_equal(*(pdf[actual.columns] for pdf in ordered))
    n_distinct = len(expected[is_valid].groupby(["pool_id", "home_team", "away_team"]))
    assert scored_counts == [n_distinct] * 2 and n_distinct < is_valid.sum() < len(
        expected
    )


def test_exported_trees_reproduce_predicted_probabilities(
    spark, awkward_dir, few_rounds
):
    nodes = {
        row[:3]: row for row in steps.fit_outcome_model(spark, awkward_dir).collect()
    }

    def select_child(node, value):
        if value is None:
            return node.missing_node
        return node.left_node if value <= node.threshold else node.right_node

    def compute_probability(ensemble, row):
        margin = 0.0
        for tree_no, weight in enumerate([1, 0.05, 0.05]):
            node = nodes[ensemble, tree_no, 0]
            while node.feature:
                node = nodes[ensemble, tree_no, select_child(node, row[node.feature])]
            margin += weight * node.value
        return 1 / (1 + math.exp(-2 * margin))

    labelled_df = inputs.labelled_matches(spark, awkward_dir)
    expected = []
    for row in labelled_df.select("match_id", *assemble_features({})).collect():
        probs = [compute_probability(name, row) for name in PROBABILITIES]
        expected.append((row.match_id, *(prob / sum(probs) for prob in probs)))
    scored_df = steps.predict_proba(spark, awkward_dir)
    assert_same_rows(scored_df.select("match_id", *PROBABILITIES), expected)

    saved_roots_df = steps.save_model(spark, awkward_dir).where("node_no = 0")
    expected_trees = sorted(itertools.product(PROBABILITIES, range(3)))
    assert (
        to_sorted_rows(saved_roots_df.select("ensemble", "tree_no")) == expected_trees
    )


def test_training_report_matches_predictions(spark, awkward_dir, few_rounds):
    scored = to_pandas(models.train_outcome_model(spark, awkward_dir).where("is_test"))
    report = to_pandas(steps.train_and_evaluate(spark, awkward_dir))
    is_correct = scored.prediction == scored.result
    true_class_probs = scored[PROBABILITIES].to_numpy()[
        np.arange(len(scored)), scored.result
    ]
    assert np.allclose(report.accuracy, is_correct.mean())
    assert np.allclose(report.log_loss, -np.log(true_class_probs).mean())
    recalls = is_correct.groupby(scored.result).mean()
    recalls_with_averages = [*recalls, recalls.mean(), is_correct.mean()]
    assert sorted(report.recall_score) == pytest.approx(sorted(recalls_with_averages))


def test_matchup_breakdown_formats_each_outcome(spark, awkward_dir, few_rounds):
    expected = [
        (row.request_id, label, prob, f"{100 * prob:.1f}%")
        for row in models.predict_matchups(spark, awkward_dir)
        .where("status = 'ok'")
        .collect()
        for label, prob in [
            (f"{row.home_team} win", row.p_home),
            ("Draw", row.p_draw),
            (f"{row.away_team} win", row.p_away),
        ]
    ]
    assert_same_rows(
        models.matchup_breakdown(spark, awkward_dir).drop("outcome_no"), expected
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_degenerate_training_data_yields_valid_probabilities(spark, n_rows):
    rows = [(*[value] * 5, 2) for value in (None, math.inf, -1e300, 0.0)]
    schema = ", ".join([*(f"{name} double" for name in FEATURES), "result int"])
    fitted = fit_outcome_model(
        spark.createDataFrame(rows[:n_rows], schema), Boosting(rounds=3)
    )
    assert_probabilities(
        to_pandas(predict_proba(fitted, spark.createDataFrame(rows, schema)))
    )


def test_requests_are_scored_or_rejected_with_status(spark, awkward_dir, few_rounds):
    predictions = to_pandas(models.predict_matchups(spark, awkward_dir))
    is_valid = predictions.status == "ok"
    assert predictions.request_id.is_unique and len(predictions) == 120
    assert set(predictions.status) == {
        "ok",
        "missing_team",
        "same_team",
        "unknown_team",
    }
    assert (
        predictions.loc[~is_valid, ["rank_gap", *PROBABILITIES]].isna().all(axis=None)
    )
    assert_probabilities(predictions[is_valid])


def test_higher_ranked_team_is_favoured(spark, folder, trained):
    scored = to_pandas(
        forecast.answer_matchups(load_table(spark, folder, "matchups"), trained)
    )
    home_higher = scored[scored.rank_gap > 0]
    home_lower = scored[scored.rank_gap < 0]
    assert home_higher.p_home.mean() > home_lower.p_home.mean() + 0.1
    assert home_higher.p_away.mean() < home_lower.p_away.mean() - 0.1


def test_bracket_forecast_probabilities_sum_to_slots_per_stage(spark, folder, trained):
    published_df = forecast.publish_forecast(
        load_table(spark, folder, "brackets"), trained
    )
    expected = run_sql(f"WITH {ENTRANT_FORM} FROM entrant_form", folder)
    assert_same_rows(published_df.select(*expected.column_names), expected)

    published_pdf = to_pandas(published_df)
    assert (np.diff(published_pdf[list(STAGES)]) <= 0).all()
    for _, bracket in published_pdf.groupby("bracket_id"):
        totals = [100 * min(n, len(bracket)) for n in (8, 4, 2, 1)]
        assert bracket[list(STAGES)].sum().tolist() == pytest.approx(
            totals, abs=len(bracket) / 20
        )
    four_round_brackets = published_pdf[published_pdf.n_rounds == 4]
    assert four_round_brackets.team_rank.corr(four_round_brackets.win_title_pct) < -0.2


def test_feature_effects_match_brute_force_shapley_values(spark, split, model):
    sample_df = (
        split.select("match_id", *FEATURES).dropna().orderBy("match_id").limit(20)
    )
    explanations = to_pandas(forecasts.explain_predictions(model, sample_df))
    explanations = explanations.set_index(["match_id", "feature"])
    sample_pdf = to_pandas(sample_df)
    masks = np.arange(32)[:, None] >> np.arange(5) & 1
    masked = np.where(
        masks, sample_pdf[FEATURES].to_numpy()[:, None], model.typical
    ).reshape(-1, 5)
    scored_df = predict_proba(
        model, spark.createDataFrame(pd.DataFrame(masked, columns=FEATURES))
    )
    coalition_probs = to_pandas(scored_df)[PROBABILITIES].to_numpy().reshape(-1, 32, 3)
    for match_id, match_probs in zip(sample_pdf.match_id, coalition_probs):
        effects = np.zeros((5, 3))
        for order in itertools.permutations(range(5)):
            path_probs = match_probs[
                np.cumsum([0, *(1 << feature for feature in order)])
            ]
            effects[list(order)] += np.diff(path_probs, axis=0) / 120
        explanation = explanations.loc[match_id].loc[FEATURES]
        assert np.allclose(
            explanation[[f"{name}_effect" for name in PROBABILITIES]], effects
        )
        assert np.allclose(
            explanation[[f"base_{name}" for name in PROBABILITIES]], path_probs[0]
        )
        assert np.allclose(explanation[PROBABILITIES], path_probs[-1])


def test_permuted_features_are_shuffled_without_replacement(spark, monkeypatch):
    monkeypatch.setattr(validation, "_ROWS_PER_RING", 100)
    df = spark.range(1000).selectExpr(
        "id AS match_id", *(f"id AS {name}" for name in FEATURES)
    )
    pairs = to_pandas(
        validation.with_permuted_features(df).select("match_id", "donor.rank_gap")
    )
    assert sorted(pairs.rank_gap) == list(range(1000))
    assert abs(pairs.match_id.corr(pairs.rank_gap)) < 0.1


def test_rank_gap_has_highest_feature_importance(split, model):
    test_df = split.where("is_test")
    report = validation.feature_importance(model, test_df).orderBy("place").collect()
    n_test, baseline_loss = (
        predict_proba(model, test_df).agg(F.count("*"), log_loss()).first()
    )
    assert sorted(row.feature for row in report) == sorted(FEATURES)
    assert all(row[1:3] == pytest.approx((n_test, baseline_loss)) for row in report)
    assert (
        report[0].feature == "rank_gap"
        and report[0].shuffled_log_loss > 1.03 * baseline_loss
    )


def test_tuning_matches_standalone_training_and_saves_best_model(
    split, model, stopped_at, store
):
    scores = train.tune_model(split.drop("is_test"), store, rounds=[3, 6, 12]).collect()
    scores_by_params = {row[:2]: row for row in scores}
    assert set(scores_by_params) == set(itertools.product([2, 4, 6], [3, 6, 12]))
    candidate = scores_by_params[4, 12]
    metrics_df = forecast_scores(predict_proba(stopped_at(12), split.where("is_test")))
    assert_same_rows(
        metrics_df, [(candidate.n_test, candidate.accuracy, candidate.log_loss)]
    )
    assert candidate.n_train + candidate.n_test == split.count()

    (best,) = (row for row in scores if row.is_best)
    assert best.log_loss == min(row.log_loss for row in scores)
    saved = load_model(store.spark, store.path(train.TUNED_MODEL))
    assert saved.settings == replace(
        model.settings, rounds=best.n_rounds, depth=best.max_depth
    )
    rescored_df = predict_proba(saved, split.where("is_test"))
    assert_same_rows(rescored_df.agg(log_loss()), [(best.log_loss,)])


def test_backtest_does_not_leak_test_year_into_training(split, store):
    predictions_df = train.backtest_model(split, store)
    assert_beats_constant_baseline(to_pandas(predictions_df), by=0.03)
    years = to_pandas(split.select(F.year("match_date").alias("year"))).year
    sizes = [
        (year, (years < year).sum(), (years == year).sum())
        for year in (2024, 2025, 2026)
    ]
    assert (
        to_sorted_rows(predictions_df.groupBy("test_year", "n_train").count()) == sizes
    )
    assert store.read(train.BACKTEST_SCORES).count() == 3

    relabelled_df = split.withColumn(
        "result", F.expr("if(year(match_date) >= 2025, 1, result)")
    )
    runs = [
        validation.walk_forward_backtest(df, 3, Boosting(3))
        for df in (split, relabelled_df)
    ]
    assert_same_rows(*(run.where("test_year <= 2025").drop("result") for run in runs))
