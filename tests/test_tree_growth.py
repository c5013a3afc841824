"""Tests for single-task and distributed histogram boosting against MLlib, on synthetic matches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from matchlytics.models import boosting, tree_growth
from matchlytics.models.boosting import (
    Boosting,
    feature_vector,
    fit_ensembles,
    weighted_examples,
)
from matchlytics.models.outcome import OutcomeModel, predict_proba, staged_proba
from matchlytics.schemas import FEATURES, OUTCOMES, PROBABILITIES
from tests.scoring import to_pandas


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(2)
    x = pd.DataFrame(
        rng.integers(0, [900, 4, 4, 6, 6], (5000, 5)) / 2, columns=FEATURES
    )
    x.rank_gap -= 225
    margin = (
        x.rank_gap / 150
        + x.home_form
        - x.away_goal_diff_form / 2
        + rng.normal(size=len(x))
    )
    x.loc[(margin > 1) & (rng.random(len(x)) < 0.2), "rank_gap"] = np.nan
    return weighted_examples(
        spark.createDataFrame(x.assign(result=np.digitize(margin, [-0.5, 0.5])))
    )


def described(ensembles):
    return [ensemble.toDebugString.partition("\n")[2] for ensemble in ensembles]


def predict_probabilities(ensembles, df):
    scored = predict_proba(OutcomeModel(ensembles, Boosting(), []), df)
    return to_pandas(scored)[PROBABILITIES].to_numpy()


def test_probabilities_match_mllib_gbt_classifier(examples):
    min_weight_fraction = 100 / examples.agg(F.sum("weight")).first()[0]
    gbt = GBTClassifier(featuresCol=boosting.VECTOR, weightCol="weight", maxBins=256)
    gbt.setParams(
        maxIter=5,
        maxDepth=3,
        stepSize=0.3,
        minWeightFractionPerNode=min_weight_fraction,
    )
    expected = [
        gbt.fit(
            examples.select(
                feature_vector(), F.expr(f"int(result = {outcome}) label"), "weight"
            )
        )
        for outcome in OUTCOMES
    ]
    fitted = fit_ensembles(examples, Boosting(5, 3, 0.3, min_leaf=100))
    assert (
        np.abs(
            predict_probabilities(fitted, examples)
            - predict_probabilities(expected, examples)
        ).max()
        < 1e-9
    )


def test_distributed_fit_matches_single_task_fit(examples, limit_groups, monkeypatch):
    params = Boosting(6, 3, min_leaf=40)
    single_task_trees = described(fit_ensembles(examples, params))
    limit_groups(1000)
    for name, value in {
        "_TASK_CELLS": 1000,
        "_BLOCK_CELLS": 300,
        "_REBUILD_EVERY": 4,
    }.items():
        monkeypatch.setattr(tree_growth, name, value)
    assert (
        described(fit_ensembles(examples.repartition(5), params)) == single_task_trees
    )


def test_small_fit_runs_fewer_jobs_than_trees(spark, examples):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "small fit")
    try:
        fit_ensembles(examples, Boosting(40, min_leaf=40))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("small fit")) < 3 * 40


def test_high_cardinality_features_are_aggregated_into_ranges(examples, monkeypatch):
    monkeypatch.setattr(boosting, "_MAX_RUNS", 100)
    pdf = to_pandas(examples)
    ranges = boosting._feature_value_ranges(examples)
    assert len(ranges["rank_gap"]) <= 101 and len(ranges["home_form"]) == 4
    assert ranges["rank_gap"][:, 2].sum() == pdf.weight.sum()
    for lower, upper, weight in ranges["rank_gap"]:
        in_range = (
            pdf.rank_gap.isna()
            if np.isnan(lower)
            else pdf.rank_gap.between(lower, upper)
        )
        assert pdf.weight[in_range].sum() == weight


def run_and_count_stages(spark, job_group, compute):
    """Run `compute` and return its result and the number of stages executed (not skipped)."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = compute()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, sum(1 for stage in stages if stage and stage.numCompletedTasks)


def test_distributed_fit_runs_one_stage_per_tree_level(
    spark, examples, limit_groups, monkeypatch
):
    def grow_and_check_stages(cells, config):
        trees, n_stages = run_and_count_stages(
            spark, "levels", lambda: tree_growth.grow_trees(cells, config)
        )
        assert 6 * 2 <= n_stages < 2 * 6 * 2
        return trees

    limit_groups(1000)
    monkeypatch.setattr(boosting, "grow_trees", grow_and_check_stages)
    fit_ensembles(examples, Boosting(6, 2, min_leaf=40))


def test_fitting_leaf_sizes_jointly_matches_separate_fits(
    examples, limit_groups, monkeypatch
):
    sizes = [40, 900]
    separate = [
        described(fit_ensembles(examples, Boosting(2, 2, min_leaf=size)))
        for size in sizes
    ]
    limit_groups(1000)
    for name, value in {"_TASK_CELLS": 1000, "_FAN_IN": 2}.items():
        monkeypatch.setattr(tree_growth, name, value)
    joint = boosting.fit_leaf_sizes(examples, Boosting(2, 2), sizes)
    assert list(map(described, joint)) == separate and separate[0] != separate[1]


def test_staged_proba_avoids_per_tree_expression_evaluation(examples):
    params = Boosting(4, min_leaf=40)
    ensembles = fit_ensembles(examples, params)
    staged = staged_proba(OutcomeModel(ensembles, params, []), examples, [2, 4])
    assert (
        "lambdafunction" not in staged._jdf.queryExecution().optimizedPlan().toString()
    )
    final_proba = to_pandas(staged.where("n_rounds = 4"))[PROBABILITIES].to_numpy()
    assert (
        np.abs(final_proba - predict_probabilities(ensembles, examples)).max() < 1e-12
    )


def test_block_deduplicates_bins_shared_by_consecutive_cells():
    cells = [(gap, form, 1, 2, 3, 1, 0, 2) for form in (4, 5) for gap in range(300)]
    (first_bins, run_ids, other_bins), weights, _ = tree_growth._block(
        [np.array(cells, float).T], [300] * 5
    )
    assert other_bins.T.tolist() == [[4, 1, 2, 3], [5, 1, 2, 3]]
    assert list(zip(first_bins, *other_bins[:, run_ids], *weights[:-1])) == cells


@pytest.mark.parametrize("n_cuts", [0, 7, 8, 63, 64, 200])
def test_leaf_lookup_matches_applying_splits_sequentially(n_cuts):
    rng = np.random.default_rng(n_cuts)
    bins = rng.integers(0, 300, (5, 4000))
    feature = rng.integers(0, 5, n_cuts)
    low = rng.integers(0, 2, n_cuts)
    high = rng.integers(100, 200, n_cuts)
    splits = [(i // 2, i, 1.0) for i in range(n_cuts)]
    expected = np.zeros(4000, int)
    for leaf, i, _ in splits:
        feature_bins = bins[feature[i]]
        expected[
            (expected == leaf) & ((feature_bins < low[i]) | (feature_bins >= high[i]))
        ] = (i + 1)
    config = tree_growth.GrowthConfig([300] * 5, feature, low, high, [], [], 1.0)
    cells = tree_growth.Cells(bins[0], np.arange(4000), bins[1:])
    assert np.array_equal(
        cells.leaves(config.masks(splits, range(n_cuts + 1))), expected
    )
    even_leaf_masks = config.masks(splits, range(0, n_cuts + 1, 2))
    assert np.array_equal(
        cells.within(even_leaf_masks), np.flatnonzero(expected % 2 == 0)
    )
