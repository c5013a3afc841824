"""Test that jobs scoring whole tables avoid row-by-row tree traversal."""

import pytest
from pyspark.ml.classification import GBTClassificationModel

from matchlytics.plans import brackets, inputs, models, steps, streams
from matchlytics.sources.versioned import VersionedTable
from tests.scoring import assert_probabilities, to_pandas


@pytest.fixture
def walks(monkeypatch, few_rounds):
    """Record the ensemble's tree count for each call to MLlib's row-by-row ``transform``."""
    original_transform = GBTClassificationModel.transform
    tree_counts = []

    def spy_transform(ensemble, df):
        tree_counts.append(len(ensemble.treeWeights))
        return original_transform(ensemble, df)

    monkeypatch.setattr(GBTClassificationModel, "transform", spy_transform)
    return tree_counts


def test_all_ranked_matches_are_scored_in_bulk(spark, awkward_dir, walks):
    scored_pdf = to_pandas(steps.predict_proba(spark, awkward_dir))
    assert_probabilities(scored_pdf)
    assert (
        len(scored_pdf) == inputs.labelled_matches(spark, awkward_dir).count()
        and not walks
    )


def test_candidate_models_are_scored_in_bulk(spark, mixed_dir, walks):
    root_nodes_df = steps.fit_outcome_model(spark, mixed_dir).where("node_no = 0")
    assert root_nodes_df.count() == 3 * 3 and not walks


def test_permuted_features_are_scored_in_bulk(spark, awkward_dir, walks):
    report_pdf = to_pandas(models.feature_importance(spark, awkward_dir))
    assert sorted(report_pdf.place) == [1, 2, 3, 4, 5] and not walks


def test_training_scores_every_match_in_bulk(spark, awkward_dir, walks):
    assert_probabilities(to_pandas(models.train_outcome_model(spark, awkward_dir)))
    assert not walks


def test_classification_report_uses_bulk_scoring(spark, awkward_dir, walks):
    report_pdf = to_pandas(steps.train_and_evaluate(spark, awkward_dir))
    assert len(report_pdf) == 5 and (report_pdf.log_loss > 0).all() and not walks


def test_matchups_are_scored_in_bulk(spark, awkward_dir, walks):
    predictions_df = models.predict_matchups(spark, awkward_dir)
    assert_probabilities(to_pandas(predictions_df.where("status = 'ok'")))
    assert not walks


def test_matchup_breakdown_scores_once_for_all_three_rows(spark, awkward_dir, walks):
    breakdown_df = models.matchup_breakdown(spark, awkward_dir)
    plan = breakdown_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and not walks


def test_predictions_and_rejections_share_one_scoring_pass(
    spark, awkward_dir, walks, monkeypatch
):
    original_write, plans = VersionedTable.write, []

    def spy_write(table, df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(table, df, batch_id)

    monkeypatch.setattr(VersionedTable, "write", spy_write)
    assert_probabilities(to_pandas(streams.stream_matchup_scoring(spark, awkward_dir)))
    assert plans and not any("Join" in plan for plan in plans) and not walks


def test_out_of_time_matches_are_scored_in_bulk(spark, mixed_dir, walks):
    lift_pdf = to_pandas(models.model_lift_over_elo(spark, mixed_dir))
    assert sorted(lift_pdf.model) == ["class_shares", "elo_only", "full"] and not walks


def test_refresh_scores_matches_and_ties_in_bulk(spark, awkward_dir, walks):
    title_pcts = to_pandas(
        brackets.refresh_all_outputs(spark, awkward_dir)
    ).win_title_pct
    assert len(title_pcts) and title_pcts.between(0, 100).all() and not walks


def test_training_for_saved_model_avoids_row_by_row_scoring(
    spark, mixed_dir, walks, monkeypatch
):
    monkeypatch.setattr(inputs, "_trained_stores", {})
    assert (
        steps.save_model(spark, mixed_dir).where("node_no = 0").count() == 3 * 3
        and not walks
    )
