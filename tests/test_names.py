"""Tests for fuzzy name matching, using synthetic names and misspellings."""

import random

from matchlytics.operators.names import apply_spellings, unify_team_spellings
from matchlytics.plans import ratings
from matchlytics.scaling import similarity
from matchlytics.sources.scratch import materialize
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_find_similar_names_returns_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(4)
    alphabet = "ab é\U0001f981"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    known = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(40), *range(14), 150]
    }
    queries = {add_typos(text) for text in sorted(known) * 20}
    pairs = [(q, k) for q in queries for k in known if abs(len(q) - len(k)) <= 2]
    expected = [(q, k, d) for q, k in pairs if (d := edit_distance(q, k)) <= 2]
    known_rows = [(pool_id, text) for text in known for pool_id in (1, 2)]
    actual = similarity.find_similar_names(
        spark.createDataFrame(
            [(1, text) for text in queries], "pool_id long, asked string"
        ),
        spark.createDataFrame(known_rows, "pool_id long, known string"),
    )
    assert len(expected) > 500
    assert_same_rows(actual.select("asked", "known", "distance"), expected)


def test_names_with_common_prefix_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    prefix = "Association of Allied Works Teams, Branch " * 2
    pair_counts = []
    known = [prefix + "".join(rng.choices("abcdefgh", k=7)) for _ in range(200)]
    queries = [
        known[0][1:],
        known[1][:-2],
        known[2][1:-1],
        f"x{known[3]}x",
        known[4][:-3] + "xyz",
    ]
    expected = [
        (q, k, d) for q in queries for k in known if (d := edit_distance(q, k)) <= 2
    ]

    def count_pairs(df):
        materialized = materialize(df)
        if {"asked", "known"} <= set(df.columns):
            pair_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(similarity, "_CROWD", 20)
    monkeypatch.setattr(similarity, "materialize", count_pairs)
    actual = similarity.find_similar_names(
        spark.createDataFrame(
            [(1, text) for text in queries], "pool_id long, asked string"
        ),
        spark.createDataFrame(
            [(1, text) for text in known], "pool_id long, known string"
        ),
    )
    assert_same_rows(actual.select("asked", "known", "distance"), expected)
    assert 4 <= len(expected) <= sum(pair_counts) < 30


def test_merges_variants_and_typos_but_not_similar_distinct_names(spark):
    frequent_names = ["Café Rovers", "Krarvix Town", "Krirvix Town", "Academy 21"]
    merged = {
        " CAFÉ  ROVERS": ("Café Rovers", "variant"),
        "Cafe\u0301 Rovers": ("Café Rovers", "variant"),
        "Café Rovres": ("Café Rovers", "typo"),
        "krarvix twn": ("Krarvix Town", "typo"),
    }
    distinct_names = ["Academy 23", "Visiting Guests", "Kralzix Town"]
    pairs = [(a, b) for a in frequent_names for b in frequent_names if a != b] * 3
    pairs += [(name, "Krirvix Town") for name in [*merged, *distinct_names, None]]
    pairs += [("Academi 21", "Academy 21")]
    results = samples.results(spark, [("2020-01-01", *pair, 1, 0) for pair in pairs])

    mapping = materialize(unify_team_spellings(results))
    unchanged = {
        name: (name, "canonical")
        for name in [*frequent_names, *distinct_names, "Academi 21"]
    }
    assert {
        r.team: (r.canonical_team, r.reason) for r in mapping.collect()
    } == merged | unchanged

    renamed = apply_spellings(results, mapping)
    assert renamed.columns == results.columns
    expected = [(merged.get(home, [home])[0], away) for home, away in pairs]
    assert_same_rows(renamed.select("home_team", "away_team"), expected)


def test_unified_leaderboard_deduplicates_team_spellings(spark, awkward_dir):
    leaderboard = ratings.unified_elo_leaderboard(spark, awkward_dir).filter(
        "pool_id = -7"
    )
    teams = [team for (team,) in to_sorted_rows(leaderboard.select("team"))]
    assert [team for team in teams if team.strip().lower() == "busy town"] == [
        "Busy Town"
    ]
