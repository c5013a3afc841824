"""Test publishing the cleaned match history and seeding brackets from final standings."""

import itertools
from collections import Counter

import pytest

from matchlytics import cli
from matchlytics.jobs import clean, forecast, prepare
from matchlytics.operators.brackets import validate_brackets
from matchlytics.operators.names import unify_team_spellings
from matchlytics.operators.seeding import seed_order
from matchlytics.plans import history, history_sql
from matchlytics.scaling import joins
from matchlytics.sources.csv_files import read_brackets
from matchlytics.sources.tables import table_path
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def brute_force_clean(records, spellings):
    """Yield the expected published rows from a single pass over the matches in rating order."""
    by_frequency = sorted(
        spellings, key=lambda row: (-row.appearances, row.team), reverse=True
    )
    most_frequent = {
        (row.pool_id, row.canonical_team): row.team for row in by_frequency
    }
    name_lookup = {
        row[:2]: most_frequent[row.pool_id, row.canonical_team] for row in spellings
    }
    ratings, first_ids = {}, {}
    for record in sorted(
        records, key=lambda row: (str(row["match_date"]), row["match_id"])
    ):
        match_id, pool_id, match_date, home, away, *scores = list(record.values())[:7]
        home, away = name_lookup.get((pool_id, home)), name_lookup.get((pool_id, away))
        violations = {
            "incomplete": None in (match_date, home, away),
            "self_match": home == away,
            "no_result": None in scores,
            "negative_score": None not in scores and min(scores) < 0,
        }
        if any(violations.values()):
            yield match_id, pool_id, home, away, next(
                filter(violations.get, violations)
            ), None, None, None
        elif (
            first_id := first_ids.setdefault(
                (pool_id, match_date, *sorted([home, away])), match_id
            )
        ) < match_id:
            yield match_id, pool_id, home, away, "repeat", first_id, None, None
        else:
            home_elo, away_elo = (
                ratings.get((pool_id, team), 1500.0) for team in (home, away)
            )
            actual_score = (scores[0] > scores[1]) + (scores[0] == scores[1]) / 2
            delta = 20 * (actual_score - 1 / (1 + 10 ** ((away_elo - home_elo) / 400)))
            ratings[pool_id, home], ratings[pool_id, away] = (
                home_elo + delta,
                away_elo - delta,
            )
            yield match_id, pool_id, home, away, "kept", match_id, home_elo, away_elo


def test_clean_history_matches_brute_force(spark, mixed_dir, monkeypatch):
    merged = run_sql(history_sql.MERGE_RESULT_UPDATES, mixed_dir)
    spellings = unify_team_spellings(spark.createDataFrame(merged)).collect()
    expected = list(brute_force_clean(merged.to_pylist(), spellings))
    assert len(Counter(row[4] for row in expected)) == 6
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(history.publish_clean_history(spark, mixed_dir), expected)


def test_published_history_feeds_prepare_job_and_survives_failed_run(
    spark, store, monkeypatch
):
    invalid_matches = [
        ("2002-01-10", " t3", "T2", 5, 0),
        ("2004-01-01", "T0", "t0", 1, 0),
    ]
    results_df = samples.results(spark, [*samples.TEN_MATCHES, *invalid_matches])
    counts = clean.publish_clean_history(results_df, None, store)
    assert list(counts.values()) == [0, 1, 1, 0, 1, 9]
    quarantined_df = store.read(clean.QUARANTINED_RESULTS).select(
        "match_id", "status", "kept_match_id"
    )
    expected = [(8, "no_result", None), (11, "repeat", 2), (12, "self_match", None)]
    assert_same_rows(quarantined_df, expected)

    monkeypatch.setattr(clean, "with_unified_names", lambda df: df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(clean, "elo_ratings", lambda *_, **__: 1 / 0)
        clean.publish_clean_history(results_df.filter("match_id < 3"), None, store)
    report = prepare.prepare_match_file(store.path(clean.CLEAN_HISTORY), store)
    assert (report.raw_rows, report.rows_kept) == (9, 8)
    clean.publish_clean_history(results_df.filter("match_id < 3"), None, store)
    assert clean.read_published_entries(store).count() == 2


def test_top_seeds_meet_last():
    assert seed_order(16) == [1, 16, 8, 9, 4, 13, 5, 12, 2, 15, 7, 10, 3, 14, 6, 11]
    assert [seed for seed in seed_order(64) if seed <= 4] == seed_order(4)
    with pytest.raises(ValueError):
        seed_order(12)


def test_only_completed_stages_are_seeded_and_bracket_ids_are_stable(spark, store):
    league = [
        ("2020-05-01", *pair, 1, 0) for pair in itertools.combinations("EDCBA", 2)
    ]
    league += [("2020-05-01", "A", "B", None, None), ("2020-06-01", "A", "B", 1, None)]
    unfinished = [
        ("2021-05-01", "B", "A", 0, 0),
        ("2021-05-02", None, None, None, None),
    ]
    seeded_df = forecast.lock_brackets(
        samples.results(spark, league + unfinished), store
    )
    expected = [
        (1, "Cup", 2020, 0, "E", "B", 1, 4),
        (1, "Cup", 2020, 1, "D", "C", 2, 3),
    ]
    assert to_sorted_rows(seeded_df.drop("bracket_id")) == expected

    locked_rows = set(to_sorted_rows(store.read(forecast.LOCKED_BRACKETS)))
    forecast.lock_brackets(samples.results(spark, unfinished[:1] + league), store)
    [added_row] = (
        set(to_sorted_rows(store.read(forecast.LOCKED_BRACKETS))) ^ locked_rows
    )
    assert added_row[1:] == (1, 0, "A", "B")


def test_all_seeded_brackets_pass_validation(spark, mixed_dir, store):
    cli.main(["draw", table_path(mixed_dir, "raw_matches"), "--store", store.root])
    validation_df = validate_brackets(
        read_brackets(spark, store.path(forecast.LOCKED_BRACKETS))
    )
    n_stages = store.read(forecast.BRACKET_SEEDS).filter("pair_no = 0").count()
    assert to_sorted_rows(validation_df.groupBy("status").count()) == [("ok", n_stages)]
