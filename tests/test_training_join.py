"""Tests for the physical plan that joins stored matches to team form to build the training set."""

from matchlytics.jobs import train
from matchlytics.plans.inputs import feature_store


def test_form_is_aggregated_after_shuffle_and_hash_joined(
    spark, awkward_dir, configure, monkeypatch
):
    def get_executed_plan(df):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(train, "materialize", get_executed_plan)
    plan = train.load_training_set(feature_store(spark, awkward_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
