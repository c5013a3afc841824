"""Test bracket probabilities against brute-force enumeration of all outcomes."""

import itertools
import math
import random

import numpy as np
import pytest

from matchlytics.operators import knockout
from matchlytics.operators.brackets import (
    bracket_entrants,
    possible_ties,
    validate_brackets,
)
from matchlytics.operators.survival import with_survival_probabilities
from matchlytics.sources.scratch import materialize
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows


def create_entrants_df(spark, *sizes):
    """Create entrants for one bracket per size, using the size as the bracket ID."""
    rows = [
        (n, 1, pair_no, f"a{pair_no}", f"b{pair_no}")
        for n in sizes
        for pair_no in range(n // 2)
    ]
    return materialize(bracket_entrants(samples.create_df(spark, "brackets", rows)))


def create_probabilities_df(spark, rows):
    return spark.createDataFrame(
        rows, "bracket_id long, slot_a int, slot_b int, p double"
    )


def enumerate_survival(size, win_prob):
    survival_probs = np.zeros((size, size.bit_length()))

    def enumerate_round(remaining_slots, round_no, path_prob):
        survival_probs[remaining_slots, round_no] += path_prob
        ties = list(zip(remaining_slots[::2], remaining_slots[1::2]))
        tie_outcomes = ([(a, win_prob(a, b)), (b, 1 - win_prob(a, b))] for a, b in ties)
        for round_outcome in itertools.product(*tie_outcomes) if ties else ():
            winners, probs = zip(*round_outcome)
            enumerate_round(list(winners), round_no + 1, path_prob * math.prod(probs))

    enumerate_round(list(range(size)), 0, 1.0)
    return survival_probs


def test_four_entrant_bracket_matches_hand_computed_values(spark):
    win_probs = {
        (0, 1): 0.6,
        (2, 3): 0.7,
        (0, 2): 0.5,
        (0, 3): 0.8,
        (1, 2): 0.4,
        (1, 3): 0.6,
    }
    probs_df = create_probabilities_df(
        spark, [(4, *tie, p) for tie, p in win_probs.items()]
    )
    report_df = knockout.advancement_report(create_entrants_df(spark, 4), probs_df)
    assert to_sorted_rows(report_df.select("slot", *knockout.STAGES)) == [
        (0, 100, 100, 60, 35.4),
        (1, 100, 100, 40, 18.4),
        (2, 100, 100, 70, 37.8),
        (3, 100, 100, 30, 8.4),
    ]


@pytest.mark.parametrize(("in_task_rounds", "unlisted"), [(7, 0.5), (7, 0.8), (1, 0.8)])
def test_survival_probabilities_match_enumeration(spark, in_task_rounds, unlisted):
    rng, sizes = random.Random(3), (2, 4, 16)
    win_probs = {
        (size, *tie): rng.choice([0.0, 1.0, rng.random(), rng.random()])
        for size in sizes
        for tie in itertools.combinations(range(size + 1), 2)
        if rng.random() < 0.8
    }
    probs_df = create_probabilities_df(
        spark, 2 * [(*tie, p) for tie, p in win_probs.items()]
    )
    survival_df = with_survival_probabilities(
        create_entrants_df(spark, *sizes), probs_df, unlisted, in_task_rounds
    )

    expected = [
        (size, slot, round_no, float(p))
        for size in sizes
        for (slot, round_no), p in np.ndenumerate(
            enumerate_survival(
                size, lambda a, b, n=size: win_probs.get((n, a, b), unlisted)
            )
        )
    ]
    assert_same_rows(
        survival_df.selectExpr("bracket_id", "slot", "posexplode(survives)"),
        expected,
        1e-12,
    )


def test_advancement_report_rounds_half_to_even(spark):
    report_df = knockout.advancement_report(
        create_entrants_df(spark, 16), create_probabilities_df(spark, [])
    )
    assert set(to_sorted_rows(report_df.select(*knockout.STAGES))) == {
        (50, 25, 12.5, 6.2)
    }


def test_multi_tile_bracket_generates_each_tie_once(spark):
    ties_df = possible_ties(create_entrants_df(spark, 256), ["team"]).select(
        "slot_a", "slot_b"
    )
    assert sorted(to_sorted_rows(ties_df)) == list(
        itertools.combinations(range(256), 2)
    )


def test_validation_reports_each_failure_reason(spark):
    brackets_df = samples.create_df(
        spark, "brackets", samples.build_edge_case_tables()["brackets"]
    )
    validation_rows = sorted(validate_brackets(brackets_df).collect(), reverse=True)
    assert [row.status for row in validation_rows] == [
        *["ok"] * 3,
        *["bad_size", "missing_team", "repeated_team", "mixed_pools"],
        *["bad_numbering"] * 2,
    ]
