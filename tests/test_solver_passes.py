"""Tests for task counts and broadcasts per solver iteration, which add driver overhead."""

import pytest
from pyspark.sql import functions as F

from matchlytics import session
from matchlytics.graphs import paired_fit
from matchlytics.models.expected_goals import fit_goal_model
from matchlytics.scaling import groups
from matchlytics.scaling.joins import held_by
from tests import samples


@pytest.fixture
def wide_cluster(configure, monkeypatch):
    """Simulate a cluster with the default 200 shuffle partitions."""
    configure({"spark.sql.shuffle.partitions": 200})
    monkeypatch.setattr(session, "is_local", lambda _: False)


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(10, 4), (900, 9)])
def test_partitions_scale_with_cores_and_rows(
    spark, wide_cluster, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(groups, "_ROWS_PER_TASK", 100)
    with held_by(spark.range(n_rows), ["id"]) as cached_df:
        assert (
            cached_df.rdd.getNumPartitions() == n_tasks and cached_df.count() == n_rows
        )


def test_goal_model_uses_one_partition_per_core(
    spark, wide_cluster, limit_groups, monkeypatch
):
    partition_counts = set()

    def stub_newton_step(system_df, couplings_df, *_):
        partition_counts.add(couplings_df.rdd.getNumPartitions())
        return system_df.withColumn("step", F.lit(0.0))

    limit_groups(1)
    monkeypatch.setattr(paired_fit, "_newton_step", stub_newton_step)
    fit_goal_model(samples.results(spark, [("2020-01-01", "A", "B", 2, 0)]), 2022)
    assert partition_counts == {4}


def test_goal_model_newton_step_does_not_broadcast(spark, limit_groups, monkeypatch):
    original_derivatives = paired_fit._derivatives
    plans = []
    row_counts = []

    def spy_derivatives(df, link):
        row_counts.append(df.toArrow().drop_null().num_rows)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_derivatives(df, link)

    limit_groups(1)
    monkeypatch.setattr(paired_fit, "_derivatives", spy_derivatives)
    monkeypatch.setattr(
        paired_fit, "_newton_step", lambda df, *_: df.selectExpr("*", "0D step")
    )
    fit_goal_model(samples.results(spark, [("2020-01-01", "A", "B", 2, 0)]), 2022)
    assert set(row_counts) == {2} and not any("Broadcast" in plan for plan in plans)
