"""Tests for group stage odds against a brute-force enumeration of synthetic groups."""

import datetime
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlytics.operators import group_stage
from matchlytics.operators.group_stage import group_stage_odds
from matchlytics.schemas import RESULTS
from tests.compare import assert_same_rows, to_sorted_rows

OPEN_FROM = datetime.date(2026, 6, 1)
SPRING = datetime.date(2026, 3, 1)
ODDS_SCHEMA = "match_id long, p_away double, p_draw double, p_home double"
# (home points, away points) for an away win, a draw and a home win.
POINTS_BY_RESULT = [(0, 3), (1, 1), (3, 0)]


def build_sample_groups():
    """Map group names to played ``(home, away, result)`` and open ``(home, away, probs)`` lists."""
    rng = random.Random(5)
    groups = {
        "decided": (
            [("A", "B", 2)] * 3 + [("B", "C", 2)] * 2,
            [("C", "D", (0.2, 0.3, 0.5))],
        )
    }
    for size in range(2, 9):
        teams = "ABCDEFGH"[:size]
        played = [
            (*rng.sample(teams, 2), rng.randrange(3)) for _ in range(2 * size - 4)
        ]
        fixture_probs = [
            (rng.uniform(0.1, 0.6), rng.uniform(0.1, 0.3)) for _ in range(6)
        ]
        fixtures = [
            (*rng.sample(teams, 2), (*probs, 1 - sum(probs))) for probs in fixture_probs
        ]
        groups[f"of {size}"] = played, fixtures
    return groups


def create_group_tables(spark, groups, extra_matches=()):
    matches, odds = list(extra_matches), []
    for name, (played, fixtures) in groups.items():
        matches += [
            (SPRING, home, away, result, 1, name) for home, away, result in played
        ]
        for home, away, probs in fixtures:
            odds.append((len(matches), *probs))
            matches.append((OPEN_FROM, home, away, None, None, name))
    rows = [(match_id, 1, *match) for match_id, match in enumerate(matches)]
    return spark.createDataFrame(rows, RESULTS), spark.createDataFrame(
        odds, ODDS_SCHEMA
    )


def compute_points(matches):
    points = Counter()
    for home, away, result in matches:
        points.update(dict(zip((home, away), POINTS_BY_RESULT[result])))
    return points


def brute_force_group_forecast(played, fixtures):
    """Return each team's points, open fixture count, expected points, P(first) and P(top two)."""
    expected = Counter()
    first = Counter()
    top_two = Counter()
    for scenario in itertools.product(range(3), repeat=len(fixtures)):
        prob = math.prod(match[2][result] for match, result in zip(fixtures, scenario))
        final = compute_points(
            played + [(*match[:2], result) for match, result in zip(fixtures, scenario)]
        )
        for team, total in final.items():
            n_above = sum(other > total for other in final.values())
            n_tied = sum(other == total for other in final.values())
            expected[team] += prob * total
            first[team] += prob * (n_above == 0) / n_tied
            top_two[team] += prob * min(max(2 - n_above, 0), n_tied) / n_tied
    points = compute_points(played)
    n_open = Counter(team for match in fixtures for team in match[:2])
    return [
        (team, points[team], n_open[team], expected[team], first[team], top_two[team])
        for team in first
    ]


@pytest.mark.parametrize(
    ("layout", "exact_fixtures", "tolerance"),
    [({}, 8, 1e-12), ({"block_teams": 2, "lane_fixtures": 2}, 1, 0.015)],
)
def test_odds_match_brute_force(spark, monkeypatch, layout, exact_fixtures, tolerance):
    monkeypatch.setattr(group_stage, "EXACT_FIXTURES", exact_fixtures)
    groups = build_sample_groups()
    ignored_matches = [
        (SPRING, "A", "Abandoned", None, None, "of 3"),
        (OPEN_FROM, "A", "Half", 1, None, "of 3"),
        (OPEN_FROM, "Self", "Self", None, None, "of 3"),
        (OPEN_FROM, "A", None, None, None, "of 3"),
        (OPEN_FROM, "A", "B", None, None, None),
        (None, "A", "B", 1, 0, "of 3"),
        (SPRING.replace(year=2025), "A", "B", 1, 0, "of 3"),
        (SPRING.replace(year=2027), "A", "B", 1, 0, "of 3"),
        (SPRING, "A", "B", 1, 0, "finished"),
    ]
    odds = group_stage_odds(
        *create_group_tables(spark, groups, ignored_matches), OPEN_FROM, **layout
    )
    expected = [
        (1, name, *row)
        for name, group in groups.items()
        for row in brute_force_group_forecast(*group)
    ]
    assert_same_rows(odds, expected, tolerance)
    assert_same_rows(odds.drop("p_first", "p_top_two"), [row[:-2] for row in expected])
    for actual, exact in zip(to_sorted_rows(odds), to_sorted_rows(expected)):
        assert 0 <= actual[-2] <= actual[-1] <= 1
        assert all(
            p == 0 for p, exact_p in zip(actual[-2:], exact[-2:]) if exact_p == 0
        )
    totals = odds.groupBy("tournament").agg(F.sum("p_first"), F.sum("p_top_two"))
    assert_same_rows(totals, [(name, 1.0, 2.0) for name in groups])


def test_odds_are_independent_of_row_order_and_block_size(spark):
    results, odds = create_group_tables(spark, build_sample_groups())
    reordered = results.orderBy(F.desc("match_id")).repartition(3)
    actual = group_stage_odds(
        reordered, odds, OPEN_FROM, block_teams=1, lane_fixtures=2
    )
    assert to_sorted_rows(actual) == to_sorted_rows(
        group_stage_odds(results, odds, OPEN_FROM)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_stage_odds(*create_group_tables(spark, {}), OPEN_FROM).collect() == []


def test_task_count_scales_with_scenarios_without_changing_odds(spark, monkeypatch):
    tables = create_group_tables(spark, build_sample_groups())
    sc = spark.sparkContext
    expected = to_sorted_rows(group_stage_odds(*tables, OPEN_FROM))
    monkeypatch.setattr("matchlytics.scaling.groups._ROWS_PER_TASK", 500)
    sc.setLocalProperty("spark.jobGroup.id", "small tasks")
    try:
        assert to_sorted_rows(group_stage_odds(*tables, OPEN_FROM)) == expected
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small tasks"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) > 30
