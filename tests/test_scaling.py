"""Tests that skew handling matches native window results and that query plans stay scalable."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlytics.plans import features, ratings, steps
from matchlytics.scaling import dominance, groups, joins, windows
from matchlytics.scaling.cogroup import stream_cogroups
from matchlytics.scaling.joins import lookup
from matchlytics.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, many rare keys and frequent ties in time and value."""
    rng = random.Random(1)
    rows = [
        (
            i,
            rng.choice(["hot", "hot", "warm", f"k{i % 20}"]),
            *rng.choices(range(-2, 9), k=3),
        )
        for i in range(400)
    ]
    return spark.createDataFrame(
        rows, "id int, key string, time int, value int, weight int"
    )


@pytest.fixture
def order(spark, limit_groups):
    limit_groups(50)
    return [F.desc("value"), F.asc("id")]


def test_row_numbers(skewed, order):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    numbered_df = windows.with_row_numbers(skewed, ["key"], {"n": order})
    assert_same_rows(numbered_df, skewed.withColumn("n", row_number))


def test_tied_rows_have_equal_rank(skewed, order):
    rank = F.rank().over(
        Window.partitionBy("key").orderBy(F.desc("value"), F.desc("time"))
    )
    ranked_df = windows.ranks(skewed, ["key"], [F.col("value"), F.col("time")], "n")
    assert_same_rows(ranked_df, skewed.withColumn("n", rank))


def test_running_sums(skewed, order):
    running_sum = F.sum("weight").over(Window.partitionBy("key").orderBy(*order))
    sums_df = windows.with_running_sums(
        skewed, ["key"], order, {"n": F.col("weight")}, at_most=400
    )
    assert_same_rows(sums_df, skewed.withColumn("n", running_sum))


def test_lookback_spans_multiple_blocks(skewed, order):
    def build_columns(window):
        return {"n": F.sum("weight").over(window.rowsBetween(-7, -1))}

    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(
        windows.with_lookback(skewed, ["key"], order, 7, build_columns), expected_df
    )


def test_splits_only_skewed_groups_unless_key_limit_is_exceeded(skewed, monkeypatch):
    def get_split_keys():
        taggers = [
            lambda df, flag=flag: df.withColumn("split", F.lit(flag))
            for flag in (False, True)
        ]
        tagged_rows = groups.apply_by_group_size(
            skewed, ["key"], *taggers, limit=50
        ).collect()
        assert len(tagged_rows) == 400
        return {row.key for row in tagged_rows if row.split}

    assert get_split_keys() == {"hot", "warm"}
    monkeypatch.setattr(groups, "_MAX_LISTED_KEYS", 1)
    assert len(get_split_keys()) > 20


@pytest.mark.parametrize("limit", [1000, 50])
def test_weight_above_matches_brute_force(skewed, limit_groups, limit):
    limit_groups(limit)
    rows = skewed.collect()

    def sum_weight_above(current):
        preceding = (
            row for row in rows if row.key == current.key and row.time < current.time
        )
        return sum(row.weight for row in preceding if row.value > current.value)

    expected = [(*row, sum_weight_above(row)) for row in rows]
    assert_same_rows(dominance.weight_above(skewed, ["key"], ["id"]), expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 40), st.integers(-3, 3)), min_size=1
    )
)
def test_sum_preceding_greater_weights_matches_brute_force(entries):
    expected = [
        sum(w for t, v, w in entries if t < time and v > val)
        for time, val, _ in entries
    ]
    assert (
        dominance.sum_preceding_greater_weights(*np.array(entries).T).tolist()
        == expected
    )


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_lookup_allows_aqe_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    assert "skew=true" in executed_plan(
        lookup(df, df.groupBy("key").count(), ["key"]), capsys
    )


def test_elo_shuffles_once_with_column_pruning_and_filter_pushdown(
    spark, awkward_dir, capsys
):
    plan = executed_plan(ratings.elo_ratings(spark, awkward_dir), capsys)
    assert plan.count("Exchange") == 1
    assert "tournament" not in plan and "IsNotNull(match_date)" in plan


def test_latest_form_applies_window_group_limit_before_single_shuffle(
    spark, awkward_dir, capsys
):
    plan = executed_plan(features.latest_form(spark, awkward_dir), capsys)
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_year_filter_is_pushed_down(spark, awkward_dir, capsys):
    plan = executed_plan(steps.since_year(spark, awkward_dir), capsys)
    assert "GreaterThanOrEqual(match_date,2002-01-01)" in plan


def test_cogroup_streams_right_side_in_sorted_order(spark):
    def summarize_group(buffered, batches):
        ids = [batch["id"].to_pylist() for batch in batches]
        row = {
            "held": len(buffered),
            "most": max(map(len, ids), default=0),
            "ids": sum(ids, [-1]),
        }
        yield pa.RecordBatch.from_pylist([row])

    buffered_df = spark.range(500).selectExpr("int(id % 2) AS key")
    streamed_df = spark.range(999, -1, -1).selectExpr("id", "int(1 + id % 2) AS key")
    schema = "held long, most long, ids array<long>"
    result_df = stream_cogroups(
        buffered_df, streamed_df, "key", 4, ["id"], summarize_group, schema
    )
    even_ids, odd_ids = ([-1, *range(start, 1000, 2)] for start in (0, 1))
    assert result_df.collect() == [
        (250, 0, [-1]),
        (250, 97, even_ids),
        (0, 97, odd_ids),
    ]


def test_salted_lookup_distributes_hot_keys(
    spark, configure, limit_groups, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    limit_groups(20)
    df = spark.range(3000).selectExpr(
        "id", "if(id < 2000, NULL, if(id < 2900, 0, id)) AS key"
    )
    lookup_df = materialize(df.filter("id < 2950").groupBy("key").count())
    joined_df = joins.salted_lookup(
        df, lookup_df, ["key"], uses="count", scatter=["id"], at_most=52, how="left"
    )
    expected_counts = [2000] * 2000 + [900] * 900 + [1] * 50 + [None] * 50
    assert_same_rows(joined_df.drop("key"), list(enumerate(expected_counts)))
    assert (
        max(dict(joined_df.groupBy(F.spark_partition_id()).count().collect()).values())
        < 1200
    )
