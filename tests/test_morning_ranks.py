"""Tests for point-in-time ranks of a pool too large for one task, on synthetic matches."""

from matchlytics.operators import morning_ranks
from matchlytics.session import MAX_GROUP_ROWS, MAX_SOLVER_ROWS
from tests import samples
from tests.compare import to_sorted_rows


def test_distributed_rank_counting_excludes_team_names(spark, configure, monkeypatch):
    teams = [letter * 500 for letter in "ABCDE"]
    matches = [
        (f"2020-01-0{1 + n // 3}", teams[n % 5], teams[n % 3], n % 4, 1)
        for n in range(15)
    ]
    results = samples.results(spark, matches)
    weight_above = morning_ranks.weight_above
    seen_dtypes = set()
    single_task_ranks = to_sorted_rows(morning_ranks.point_in_time_ranks(results))

    def capture_dtypes(entries, *columns):
        seen_dtypes.update(dtype for _, dtype in entries.dtypes)
        return weight_above(entries, *columns)

    configure({MAX_GROUP_ROWS: 16, MAX_SOLVER_ROWS: 16})
    monkeypatch.setattr(morning_ranks, "weight_above", capture_dtypes)
    assert (
        to_sorted_rows(morning_ranks.point_in_time_ranks(results)) == single_task_ranks
    )
    assert seen_dtypes == {"int", "bigint", "double"}
