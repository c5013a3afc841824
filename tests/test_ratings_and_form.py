"""Tests for ratings, ranks and form on a match history small enough to verify by hand."""

import datetime
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlytics.operators import elo_segments, features, form, matches
from matchlytics.operators.elo import current_ratings, elo_ratings
from matchlytics.operators.ranks import prepare_matches
from matchlytics.plans import history, ratings
from matchlytics.plans.inputs import raw_matches
from matchlytics.sources.scratch import materialize
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def ten(spark):
    return samples.results(spark, samples.TEN_MATCHES)


@pytest.fixture(scope="module")
def prepared(ten):
    return materialize(prepare_matches(ten))


@pytest.fixture(scope="module")
def log(prepared):
    return materialize(form.team_match_log(prepared))


def collect_column(df, name):
    return [row[name] for row in df.collect()]


def test_pre_match_ratings(ten):
    rated_df = matches.sort_chronologically(elo_ratings(ten))
    home = [
        1500,
        1500,
        1500,
        1490,
        1508.859,
        1508.604,
        1518.381,
        1507.574,
        1491.076,
        1507.183,
    ]
    away = [
        1500,
        1500,
        1510,
        1519.712,
        1500,
        1500.853,
        1490.288,
        1500.255,
        1497.364,
        1500,
    ]
    assert collect_column(rated_df, "home_elo") == pytest.approx(home, abs=1e-3)
    assert collect_column(rated_df, "away_elo") == pytest.approx(away, abs=1e-3)


def test_k_factor_and_initial_rating_are_configurable(ten):
    third_match = elo_ratings(ten, k=32, start=1000).filter("match_id = 3").first()
    assert (third_match.home_elo, third_match.away_elo) == (1000, 1016)


def test_without_pool_columns_all_matches_form_one_pool(ten):
    single_pool_df = elo_ratings(ten.drop("pool_id"), keep=["match_id"], pool=())
    assert_same_rows(single_pool_df, elo_ratings(ten, keep=["match_id"]))


def test_self_match_applies_only_away_rating_update(spark):
    ratings_df = current_ratings(
        samples.results(spark, [("2020-01-01", "A", "A", 1, 0)])
    )
    assert to_sorted_rows(ratings_df) == [(1, "A", 1, 1490.0, 1490.0)]


def test_extreme_rating_does_not_overflow(spark):
    rows = [("2020-01-01", "A", "A", 1, 0)] * 13_000 + [("2020-01-02", "A", "B", 1, 0)]
    ratings_df = current_ratings(samples.results(spark, rows))
    assert to_sorted_rows(ratings_df.select("team", "rating")) == [
        ("A", -128_480),
        ("B", 1480),
    ]


def test_segmented_elo_converges_to_sequential_ratings(
    spark, data_root, limit_groups, caplog
):
    matches_df = raw_matches(spark, f"{data_root}/sf0.001")
    expected = (
        elo_ratings(matches_df, [20, 10], keep=["match_id"]).drop("replay_no").toArrow()
    )
    limit_groups(60)
    with caplog.at_level("INFO", "matchlytics"):
        rated_df = elo_ratings(matches_df.repartition(3), [20, 10], keep=["match_id"])
    assert_same_rows(rated_df.drop("replay_no"), expected, tolerance=1e-9)
    n_passes, n_segments, _ = caplog.records[-1].args
    assert len(caplog.records) == n_passes < n_segments / 2
    replay_counts = [record.args[2] for record in caplog.records]
    assert replay_counts == sorted(set(replay_counts), reverse=True)
    assert replay_counts[-1] < replay_counts[0] / 10


def test_replay_peak_memory_does_not_grow_with_segment_length():
    initial_ratings = pa.Table.from_pylist(
        [
            {"step_no": 0, "team_no": i, "elo_k": 20.0, "rating": 1500.0}
            for i in range(50)
        ]
    )
    rng = np.random.default_rng(0)

    def make_batch():
        columns = rng.integers(0, [[50], [50], [3]], (3, 1024))
        packed = np.rec.fromarrays(columns, elo_segments._MATCH_DTYPE)
        return pa.record_batch({"packet": [packed.tobytes()]})

    def measure_peak_memory(n_batches):
        tracemalloc.start()
        [final_state] = elo_segments.close_accounts(
            initial_ratings, (make_batch() for _ in range(n_batches))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert sum(final_state["hosted"].to_pylist()) == 1024 * n_batches
        return peak_bytes

    assert 1.5 * measure_peak_memory(2) > measure_peak_memory(100)


def test_duplicate_match_join_fanout_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    day = datetime.date(2020, 1, 1)
    rows = [
        (match_id, 1, day, "A", "B", 1, 0, 1.0, 2.0, "Cup") for match_id in range(200)
    ]
    ranked_df = samples.create_df(
        spark, "ranked_matches", [*rows, (200, 1, day, "C", "D", *rows[0][5:])]
    )
    joined_df = features.attach_form(ranked_df, form.team_match_log(ranked_df))
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 200**3 + 1
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 200**3 / 2


def test_dataset_summary_scans_once_and_returns_totals_for_empty_input(
    spark, awkward_dir
):
    raw_df = raw_matches(spark, awkward_dir)
    plan = (
        matches.dataset_summary(raw_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("FileScan") == 1
    assert to_sorted_rows(matches.dataset_summary(raw_df.limit(0))) == [
        (None, 0, 0, 0, None, None)
    ]


def test_yearly_ranks_are_match_row_numbers_after_year_filter(prepared):
    sorted_df = matches.sort_chronologically(prepared)
    assert collect_column(sorted_df, "home_rank") == [4, 5, 6, 2, 3, 1, 1, 3, 2]
    assert collect_column(sorted_df, "away_rank") == [4, 2, 1, 5, 3, 6, 1, 3, 2]


def test_form_window_uses_five_preceding_rows_with_home_before_away(log):
    timeline_df = form.team_timeline(log.filter("team = 'T0'"))
    assert collect_column(timeline_df, "match_id") == [3, 5, 4, 6, 7, 8, 9, 10]
    points, goals = (collect_column(timeline_df, name) for name in form.FORM_COLUMNS)
    assert points == pytest.approx([None, 3, 2, 4 / 3, 1.75, 1.4, 0.8, 1.2])
    assert goals == pytest.approx([None, 3, 1.5, 2 / 3, 0.75, 0.4, -0.25, 0.75])


def test_latest_form_excludes_most_recent_result(log):
    assert to_sorted_rows(form.latest_form(log).drop("pool_id", "last_match_date")) == [
        ("T0", 1.2, 0.75, 2),
        ("T1", 1.5, 0.0, 3),
        ("T2", 1.0, 0.0, 1),
        ("T3", 0.5, -1.5, 6),
        ("T4", None, None, 2),
    ]


def test_same_day_matches_fan_out_only_when_joined_by_date(prepared, log):
    assert features.training_set(prepared, log).count() == 11
    joined_by_id_df = features.training_set(prepared, log, on="match_id").orderBy(
        "match_id"
    )
    assert collect_column(joined_by_id_df, "result") == [1, 0, 2, 1, 2, 0, 0, 0, 2]
    assert collect_column(joined_by_id_df, "rank_gap") == [0, -3, -5, 3, 0, 5, 0, 0, 0]
    with pytest.raises(ValueError, match="date_team"):
        features.training_set(prepared, log, on="date")


def test_rating_quantiles_are_within_half_a_percent(spark, mixed_dir):
    rated_rows = elo_ratings(
        raw_matches(spark, mixed_dir), keep=["match_date"]
    ).collect()
    estimates = ratings.approx_rating_quantiles(spark, mixed_dir).collect()
    assert len(estimates) == 7 * len({row.match_date.year for row in rated_rows})
    for year, pct, n_values, rating in estimates:
        year_rows = [row for row in rated_rows if row.match_date.year == year]
        values = [elo for row in year_rows for elo in (row.home_elo, row.away_elo)]
        assert n_values == len(values)
        assert sum(value < rating for value in values) <= n_values * (pct + 0.5) / 100
        assert sum(value <= rating for value in values) >= n_values * (pct - 0.5) / 100


def test_coverage_estimates_are_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    team_matches_df = matches.team_perspectives(
        matches.filter_usable(raw_matches(spark, data_dir))
    )
    canonical_opponent = F.when(F.col("team") < F.col("opponent"), F.col("opponent"))
    exact_df = team_matches_df.rollup(F.year("match_date")).agg(
        F.sum("is_home"),
        F.count_distinct("pool_id", "team"),
        F.count_distinct("pool_id", "team", canonical_opponent),
    )
    estimates = to_sorted_rows(history.approx_coverage_counts(spark, data_dir))
    for estimate, expected in zip(estimates, to_sorted_rows(exact_df), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)
