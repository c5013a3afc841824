"""Tests comparing reports on a small synthetic dataset with hand-calculated values."""

import datetime

import pytest

from matchlytics.plans import brackets, history, ratings, steps
from tests import samples
from tests.compare import assert_same_rows

MATCHES = [
    (1, "A", "B", 2, 0),
    (2, "B", "A", 0, 1),
    (3, "A", "C", 1, 1),
    (4, "C", "A", 3, 0),
    (5, "B", "C", 2, 2),
    (5, "C", "C", -1, 0),
    (6, "A", None, 1, None),
    (None, "A", "B", None, None),
]
# Win and draw probabilities for the lower slot in each pair. Pair (1, 3) has no odds.
SAMPLE_ODDS = {
    (0, 1): (0.2, 0.2),
    (2, 3): (0.6, 0),
    (0, 2): (0.5, 0),
    (0, 3): (1, 0),
    (1, 2): (0.3, 0.2),
}


def day(day_of_month):
    return day_of_month and datetime.date(2020, 1, day_of_month)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    noon = datetime.datetime(2020, 1, 2, 12)
    tables = {
        "raw_matches": [
            (match_id, 1, day(day_of_month), *rest, "Cup", None, None, False, noon)
            for match_id, (day_of_month, *rest) in enumerate(MATCHES, 1)
        ],
        "matchups": [(1, 1, "B", "A", noon), (2, 1, "A", "C", noon.replace(day=1))],
        "brackets": [(1, 1, 0, "A", "B"), (1, 1, 1, "C", "D")],
        "tie_odds": [(1, *slots, *probs) for slots, probs in SAMPLE_ODDS.items()],
    }
    data_dir = samples.write_tables(tmp_path_factory.mktemp("reports"), tables)
    return lambda query: query(spark, data_dir).drop("pool_id", "bracket_id")


def test_streaks(run):
    # A: win, win, draw, loss. B: loss, loss, draw. C: draw, win, draw.
    expected = [("A", 2, 3, 1, "L", 1), ("B", 0, 1, 2, "D", 1), ("C", 1, 3, 0, "D", 1)]
    assert_same_rows(run(history.team_streaks), expected)


def test_standings(run):
    expected = [("A", 4, 2, 1, 1, 4, 4, 7, 1), ("B", 3, 0, 1, 2, 2, 5, 1, 3)]
    expected.append(("C", 3, 1, 2, 0, 6, 3, 5, 2))
    assert_same_rows(
        run(history.season_standings).drop("tournament", "match_year"), expected
    )


def test_head_to_head(run):
    expected = [
        ("A", "B", 2, 2, 0, 0, 3, 0, day(2), "A"),
        ("A", "C", 2, 0, 1, 1, 1, 4, day(4), "C"),
        ("B", "C", 1, 0, 1, 0, 2, 2, day(5), None),
    ]
    assert_same_rows(run(history.head_to_head_records), expected)


def test_audit_flags_data_quality_issues(run):
    issues_by_id = {
        5: ["double_booked"],
        6: ["double_booked", "negative_score", "self_match"],
        7: ["half_score", "missing_team"],
        8: ["missing_date", "unplayed"],
    }
    expected = [
        (match_id, issue)
        for match_id, issues in issues_by_id.items()
        for issue in issues
    ]
    assert_same_rows(run(history.audit_match_history), expected)


def test_as_of_ratings_exclude_same_day_matches(run):
    expected = [(1, 1490.0, 1510.0, 1 / (1 + 10**0.05)), (2, 1500.0, 1500.0, 0.5)]
    assert_same_rows(run(ratings.matchup_ratings_as_of), expected)


def test_winners_are_paired_in_the_next_round(run):
    pairings = [(1, 0, 0, 1, "A", "B"), (1, 1, 2, 3, "C", "D"), (2, 0, 1, 2, "B", "C")]
    assert_same_rows(run(steps.pair_next_round), pairings)
    results = [
        (1, 0, "A", "B", 0.3, "B"),
        (1, 1, "C", "D", 0.6, "C"),
        (2, 0, "B", "C", 0.4, "C"),
    ]
    assert_same_rows(run(brackets.favourites_bracket), results)


def test_meeting_odds(run):
    finals = [(0, 2, 2, 0.18), (0, 3, 2, 0.12), (1, 2, 2, 0.42), (1, 3, 2, 0.28)]
    assert_same_rows(
        run(brackets.meeting_odds), [(0, 1, 1, 1.0), (2, 3, 1, 1.0), *finals]
    )
