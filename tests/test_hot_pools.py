"""Tests for data skew: an oversized pool must not add overhead for the rest of the table."""

from pyspark.sql import functions as F

from matchlytics.operators.ranks import prepare_matches
from matchlytics.scaling.groups import apply_by_group_size
from matchlytics.session import MAX_GROUP_ROWS
from matchlytics.sources.scratch import materialize
from tests import samples
from tests.compare import to_sorted_rows


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tournament_join_is_pruned_when_column_is_unused(spark, configure):
    matches = [(f"{year}-01-01", "A", "B", year % 3, 1) for year in range(2010, 2020)]
    results = materialize(samples.results(spark, matches))
    expected = to_sorted_rows(prepare_matches(results))
    configure({MAX_GROUP_ROWS: 5})
    prepared = prepare_matches(results)
    assert to_sorted_rows(prepared) == expected
    assert "Join" in get_optimized_plan(prepared) and "Join" not in get_optimized_plan(
        prepared.drop("tournament")
    )


def test_groups_with_numeric_keys_are_routed_without_a_join(spark):
    input_df = spark.createDataFrame([(key,) for key in (1, 1, 1, 2, None)], "key long")
    routes = (
        lambda df, name=name: df.withColumn("route", F.lit(name)) for name in "ws"
    )
    routed = apply_by_group_size(input_df, ["key"], *routes, limit=2)
    assert sorted(map(tuple, routed.collect()), key=str) == [(1, "s")] * 3 + [
        (2, "w"),
        (None, "w"),
    ]
    assert "Join" not in get_optimized_plan(routed)
