"""Tests for batch job outputs, idempotency and recovery after interruption."""

import csv
import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlytics import cli
from matchlytics.jobs import forecast, ingest, maintain, prepare, train
from matchlytics.jobs.refresh import refresh_all
from matchlytics.models.boosting import Boosting
from matchlytics.operators.elo import current_ratings
from matchlytics.operators.form import team_results, with_form
from matchlytics.operators.updates import active_results
from matchlytics.plans import features_sql, history_sql
from matchlytics.plans.inputs import raw_matches
from matchlytics.sources.tables import load_table, table_path
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql


def read_export(directory: str) -> list[dict]:
    rows = []
    for part_file in sorted(Path(directory).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_ingest_quarantines_invalid_lines_and_assigns_deterministic_ids(
    spark, awkward_dir, store
):
    uploads = load_table(spark, awkward_dir, "result_files")
    lines = ingest.ingest_uploads(uploads, store).collect()
    valid_rows = to_sorted_rows(store.read(ingest.UPLOADED_MATCHES))
    assert (
        len({match[0] for match in valid_rows})
        == sum(line.status == "ok" for line in lines)
        > 0
    )
    rejected_rows = [(*line[:4], line.text) for line in lines if line.status != "ok"]

    ingest.ingest_uploads(uploads.repartition(3), store)
    assert to_sorted_rows(store.read(ingest.UPLOADED_MATCHES)) == valid_rows
    assert_same_rows(store.read(ingest.QUARANTINED_LINES), rejected_rows)


def test_match_ids_stay_unique_and_stable_as_files_are_added(spark, store):
    body = "\n".join([samples.HEADER, *["2020-01-05,A,B,1,0,Cup"] * 2])

    def ingest_and_get_ids(n_files):
        uploads = spark.range(n_files).selectExpr("id AS file_id", "1L AS pool_id")
        ingest.ingest_uploads(uploads.withColumn("body", F.lit(body)), store)
        matches = store.read(ingest.UPLOADED_MATCHES).collect()
        return {match.match_id: (match.file_id, match.line_no) for match in matches}

    ids_before = ingest_and_get_ids(1500)
    ids_after = ingest_and_get_ids(3000)
    assert len(ids_after) == 6000 and ids_before.items() <= ids_after.items()


def test_prepare_reports_counts_and_quarantines_invalid_rows(spark, store, tmp_path):
    lines = [
        "2001-05-01,A,B,1,0,Cup",
        "2003-05-01,A,B,1,0,Cup",
        "2004-05-01,A,NA,1,0,Cup",
    ]
    (tmp_path / "results.csv").write_text(
        "\n".join([samples.HEADER, *lines, "2005-05-01,A"])
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("*/table-*"))
    report = prepare.prepare_match_file(str(tmp_path / "results.csv"), store)
    first_date = datetime.date(2001, 5, 1)
    last_date = datetime.date(2004, 5, 1)
    assert report == prepare.PrepareReport(
        3, 1, 1, first_date, last_date, rows_unreadable=1
    )
    assert store.read(prepare.UNREADABLE_RESULTS).first().reason == "malformed"
    assert store.read(prepare.UNUSABLE_RESULTS).first().match_date == last_date
    feature_report = prepare.build_feature_tables(
        store.path(prepare.PREPARED_MATCHES), store
    )
    assert feature_report == prepare.FeatureReport(matches=1, team_rows=2)
    assert set(checkpoint_dir.glob("*/table-*")) == scratch_before


@pytest.mark.parametrize(("group_limit", "n_scans"), [(1000, 2), (240, 3)])
def test_prepare_report_requires_no_extra_scan(
    spark, awkward_dir, store, monkeypatch, limit_groups, group_limit, n_scans
):
    results = raw_matches(spark, awkward_dir)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    instrumented = results.mapInArrow(count_rows, results.schema)
    monkeypatch.setattr(prepare, "read_matches", lambda *_: instrumented)
    limit_groups(group_limit)
    report = prepare.prepare_match_file("results", store)
    totals = run_sql(
        f"FROM ({history_sql.DATASET_SUMMARY}) WHERE pool_id IS NULL", awkward_dir
    )
    [(_, n_rows, n_usable, *rest)] = to_sorted_rows(totals)
    assert report == prepare.PrepareReport(n_rows, n_rows - n_usable, *rest)
    assert n_read.value == n_scans * n_rows


def test_prepare_returns_empty_report_for_empty_input(store, tmp_path):
    (tmp_path / "results.csv").write_text(samples.HEADER)
    report = prepare.prepare_match_file(str(tmp_path / "results.csv"), store)
    assert report == prepare.PrepareReport(0, 0, 0, None, None)


def test_leaderboard_export_is_sorted(spark, mixed_dir, store):
    brackets, tie_odds = (
        load_table(spark, mixed_dir, name) for name in ("brackets", "tie_odds")
    )
    leaderboard = forecast.publish_leaderboard(brackets, tie_odds, store)
    exported = read_export(store.path(forecast.LEADERBOARD_CSV))
    expected = sorted(to_sorted_rows(leaderboard.select("bracket_id", "place", "team")))
    assert [
        (int(row["bracket_id"]), int(row["place"]), row["team"]) for row in exported
    ] == expected


def test_refresh_resumes_after_failure_and_detects_new_input(
    spark, store, tmp_path, monkeypatch
):
    tables = samples.build_edge_case_tables()
    input_dir = samples.write_tables(tmp_path, tables)

    def refresh():
        paths = (table_path(input_dir, name) for name in ("raw_matches", "brackets"))
        return refresh_all(*paths, store, settings=Boosting(rounds=5))

    def fail_after_partial_write(*_):
        store.replace(train.MODEL, spark.range(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(train, "train_and_evaluate", fail_after_partial_write)
        refresh()
    assert refresh() == ["train", "forecast"]
    assert refresh() == []

    expected = run_sql(features_sql.CURRENT_TEAM_FORM, input_dir)
    actual = to_sorted_rows(
        store.read(forecast.FORECAST).filter("known").select(*expected.column_names)
    )
    assert len(actual) == len(samples.NAMES) and set(actual) <= set(
        to_sorted_rows(expected)
    )
    exported = read_export(store.path(forecast.FORECAST_CSV))
    sort_keys = [
        (int(row["bracket_id"]), -float(row["win_title_pct"])) for row in exported
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 22
    assert (
        store.read(forecast.QUARANTINED_BRACKETS).count()
        == len(tables["brackets"]) - 11
    )

    samples.write_tables(tmp_path, {"brackets": tables["brackets"][:8]})
    assert refresh() == ["forecast"]
    assert read_export(store.path(forecast.FORECAST_CSV)) == exported[-16:]


def test_out_of_order_updates_match_full_rebuild(spark, awkward_dir, store):
    updates = load_table(spark, awkward_dir, "result_updates")
    history = maintain.history_table(store)

    def refresh():
        return maintain.refresh_ratings(store), maintain.refresh_form(store)

    maintain.load_history(raw_matches(spark, awkward_dir), store)
    assert refresh() == (None, None)
    maintain.merge_updates(updates.filter("year(sent_at) >= 2024"), store)
    maintain.merge_updates(updates.filter("year(sent_at) < 2024"), store)
    refresh()
    maintain.merge_updates(updates, store)
    assert history.changes(after=2).isEmpty()
    assert all(changes.isEmpty() for changes in refresh())
    assert refresh() == (None, None)

    merged = active_results(history.read())
    assert_matches_sql(merged, history_sql.MERGE_RESULT_UPDATES, awkward_dir)
    ratings = maintain.ratings_table(store).read()
    form = maintain.form_table(store).read()
    assert_same_rows(ratings, current_ratings(merged).select(*ratings.columns))
    assert_same_rows(form, with_form(team_results(merged)).select(*form.columns))


def test_deliveries_are_incremental_and_idempotent(spark, store):
    results = samples.results(spark, samples.TEN_MATCHES)
    for number, predicate in [
        (1, "match_id <= 4"),
        (2, "match_id > 4"),
        (2, "true"),
        (1, "true"),
    ]:
        maintain.rate_delivery(results.filter(predicate), store, number)
    snapshot = maintain.snapshot_table(store).read()
    assert_same_rows(
        *(df.select("team", "rating") for df in (snapshot, current_ratings(results)))
    )


@pytest.fixture
def run(store):
    """Return a function that runs a CLI command against the test store."""
    return lambda *args: cli.main([*map(str, args), "--store", store.root])


def test_cli_rates_uploads_and_reports_invalid_input(run, store, tmp_path, awkward_dir):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text(
        f"{samples.HEADER}\n2020-01-05,A,B,1,0,Cup\nA,B"
    )
    run("ingest", tmp_path / "uploads", "--pool", 4)
    run("deliver", store.path(ingest.UPLOADED_MATCHES), "--number", 1)
    assert to_sorted_rows(maintain.snapshot_table(store).read()) == [
        (4, "A", 1510, 1),
        (4, "B", 1490, 1),
    ]

    run("query", "history.dataset_summary", awkward_dir)
    report = store.read("reports/dataset_summary")
    assert_matches_sql(report, history_sql.DATASET_SUMMARY, awkward_dir)
    with pytest.raises(SystemExit, match="lacks required columns"):
        run("prepare", table_path(awkward_dir, "brackets"))


def test_cli_end_to_end_from_results_file_to_prediction(run, store, tmp_path, capsys):
    lines = [",".join(map(str, [*match, "Cup"])) for match in samples.TEN_MATCHES]
    (tmp_path / "results.csv").write_text(
        "\n".join([samples.HEADER, *lines]).replace("None", "NA")
    )
    with pytest.raises(SystemExit, match="no completely saved model"):
        run("predict", "T0", "T1")

    run("prepare", tmp_path / "results.csv", "--first-year", 2001)
    run("features")
    run("train", "--rounds", 2)
    assert store.read(prepare.MATCHES).count() == 10
    assert "log_loss" in capsys.readouterr().out

    run("predict", "T0", "T1")
    output_rows = [line.split("%  ") for line in capsys.readouterr().out.splitlines()]
    assert [label for _, label in output_rows] == ["T0 win", "Draw", "T1 win"]
    assert sum(float(percent) for percent, _ in output_rows) == pytest.approx(
        100, abs=0.2
    )
    with pytest.raises(SystemExit, match="same_team"):
        run("predict", "T0", "T0")

    run("teams")
    assert capsys.readouterr().out.split() == ["T0", "T1", "T2", "T3", "T4"]
    (tmp_path / "bracket.csv").write_text("team_a,team_b\nT3,T1\nT0,New")
    run("forecast", tmp_path / "bracket.csv")
    entrants = store.read(forecast.FORECAST).select("slot", "team", "known")
    expected = [(0, "T3", True), (1, "T1", True), (2, "T0", True), (3, "New", False)]
    assert to_sorted_rows(entrants) == expected


def test_cli_end_to_end_from_upload_directory_to_forecast(run, store, tmp_path, capsys):
    bad_dates = [
        "30/02/2020",
        "1/2/2020",
        "01/02/20",
        "01/02/0000",
        "01/02/+02020",
        "01/02/2020 ",
    ]
    files = {
        "a.csv": ["01/02/1999,Old,A,1,0,Cup", "01/02/2020,A,B,3.00,0,Cup"],
        "b.csv": [
            "2020-02-01,A,C,0,1,Cup",
            *(f"{date},A,D,1,0,Cup" for date in bad_dates),
        ],
        "c.csv": ["02/02/2020,C,C,NA,NA,Cup", "02/02/2020,A,D,3.01,0,Cup"],
    }
    (tmp_path / "uploads").mkdir()
    for name, lines in files.items():
        (tmp_path / "uploads" / name).write_text("\n".join([samples.HEADER, *lines]))
    run("build", tmp_path / "uploads", "--pool", 1, "--date-format", "dd/MM/yyyy")
    assert capsys.readouterr().out.strip() == str(ingest.BuildReport(4, 7, 3))
    reason_counts = store.read(ingest.QUARANTINED_LINES).groupBy("reason").count()
    assert to_sorted_rows(reason_counts) == [("bad_date", 6), ("bad_score", 1)]

    first_date = datetime.date(2020, 2, 1)
    second_date = datetime.date(2020, 2, 2)
    assert to_sorted_rows(
        forecast.team_directory(store).drop("pool_id", "team_rank")
    ) == [
        ("A", 1, 2, first_date, 3.0, 3.0),
        ("B", 2, 1, first_date, None, None),
        ("C", 3, 2, second_date, 1.5, 1.0),
    ]
    run("teams")
    assert capsys.readouterr().out.split() == ["A", "B", "C"]

    run("train", "--rounds", 2)
    with pytest.raises(SystemExit, match="unknown_team"):
        run("predict", "A", "Old")
    (tmp_path / "bracket.csv").write_text("team_a,team_b\nC,Old\nA,B")
    run("forecast", tmp_path / "bracket.csv")
    known_teams = store.read(forecast.FORECAST).filter("known").select("slot", "team")
    assert to_sorted_rows(known_teams) == [(0, "C"), (2, "A"), (3, "B")]


def test_stored_latest_form_matches_reference_sql(spark, awkward_dir, store):
    prepare.build_feature_tables(table_path(awkward_dir, "ranked_matches"), store)
    assert_matches_sql(
        forecast.read_latest_form(store), features_sql.LATEST_FORM, awkward_dir
    )
