"""Tests for CSV, Parquet, versioned tables and scratch storage, using synthetic malformed files."""

import datetime
import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchlytics.schemas import RANKED_MATCHES, RESULTS
from matchlytics.sources import scratch, versioned
from matchlytics.sources.csv_files import (
    CsvReadOptions,
    read_csv,
    read_matches,
    write_csv,
)
from matchlytics.sources.tables import MissingColumnsError, replace_table, scan_table
from matchlytics.sources.uploads import check_uploads, read_upload_folder
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows


def test_csv_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    tokens = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "NA", "\ufeff", "é", ""]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    rows = list(
        zip(texts, reversed(texts), itertools.cycle([None, 0.1 + 0.2, 1e300, -0.0]))
    )
    df = spark.createDataFrame(rows, "a string, b string, x double")
    path = str(tmp_path / "out")
    write_csv(df.limit(5), path)
    write_csv(df, path)
    assert to_sorted_rows(read_csv(spark, path, df.schema)) == to_sorted_rows(rows)

    write_csv(df.limit(0), path)
    assert read_csv(spark, path, df.schema).isEmpty()


def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.csv"
    notes.write_text("keep me")
    for write, path in itertools.product([write_csv, replace_table], [tmp_path, notes]):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_external_csv_maps_columns_by_name_and_assigns_ids_in_file_order(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "\ufeffaway_team,home_team,city,date,tournament,away_score,home_score\r\n"
        '"B, the ""Owls""",Café,X,2020-01-05,Cup,2.0,3\r\n'
        "NA,A,X,NA,,NA,\r\n",
        encoding="utf-8",
    )
    assert to_sorted_rows(read_matches(spark, str(tmp_path / "in.csv"), RESULTS)) == [
        (0, 1, datetime.date(2020, 1, 5), "Café", 'B, the "Owls"', 3, 2, "Cup"),
        (1, 1, None, "A", None, None, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_invalid_rows_are_quarantined_with_a_reason(spark, tmp_path, line_end):
    bad_lines = {
        "02/04/2010,A,B,2x,0,Cup": "bad_home_score",
        "02/04/2010,A,B,1,1.5,Cup": "bad_away_score",
        "02/04/2010,A,B,1,2147483648.0,Cup": "bad_away_score",
        "tbd,A,B,1,0,Cup": "bad_match_date",
        "02/04/2010,A,B,1": "malformed",
        "02/04/2010,A,B,1,0,Cup,extra": "malformed",
    }
    valid_record = '01/04/2010,"Two\nLines",B,3.00,0,Cup'
    path = tmp_path / "in.csv"
    path.write_bytes(line_end.join([samples.HEADER, valid_record, *bad_lines]).encode())
    quarantined = []
    options = CsvReadOptions("dd/MM/yyyy", lambda df: quarantined.extend(df.collect()))
    assert to_sorted_rows(read_matches(spark, str(path), RESULTS, options)) == [
        (0, 1, datetime.date(2010, 4, 1), "Two\nLines", "B", 3, 0, "Cup")
    ]
    assert [row.reason for row in quarantined] == list(bad_lines.values())
    assert "2x" in quarantined[0].text and quarantined[0].file.endswith("in.csv")
    with pytest.raises(ValueError, match="6 unreadable rows; bad_home_score"):
        read_matches(spark, str(path), RESULTS, CsvReadOptions("dd/MM/yyyy"))


@pytest.mark.parametrize("split_bytes", [2000, 2_000_000])
def test_ids_are_ordered_by_file_path_and_row_position(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (input_dir := tmp_path / "results.csv").mkdir()
    for name, scores in {
        "a": range(2),
        "b": range(2, 300),
        "c d": range(300, 310),
    }.items():
        lines = [f"2020-01-05,A,B,{score},0,Cup" for score in scores]
        (input_dir / f"{name}.csv").write_text("\n".join([samples.HEADER, *lines]))
    matches = read_matches(spark, str(input_dir), RESULTS)
    id_score_pairs = matches.select("match_id", "home_score").collect()
    assert sorted(id_score_pairs) == [(n, n) for n in range(310)]


@pytest.mark.parametrize(
    "write, read", [(write_csv, read_csv), (replace_table, scan_table)]
)
def test_failed_write_preserves_previous_output(spark, tmp_path, write, read):
    path = str(tmp_path / "out")
    schema = spark.range(0).schema
    write(spark.range(3), path)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 90, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        write(failing_df, path)
    assert read(spark, path, schema).count() == 3
    write(spark.range(5), path)
    assert read(spark, path, schema).count() == 5


def test_missing_columns_error_lists_column_names(spark, store, tmp_path):
    (tmp_path / "in.csv").write_text(f"{samples.HEADER}\n")
    assert read_matches(spark, str(tmp_path / "in.csv"), RESULTS).isEmpty()
    with pytest.raises(MissingColumnsError, match="home_goals, away_goals, home_rank"):
        read_matches(spark, str(tmp_path / "in.csv"), RANKED_MATCHES)
    store.replace("ids", spark.range(1))
    with pytest.raises(MissingColumnsError, match="match_id"):
        scan_table(spark, store.path("ids"), RESULTS)


def test_upload_validation_assigns_a_status_to_each_line(spark, tmp_path):
    long_name = 'x""' * 20_000
    lines = {**samples.UPLOADED_LINES, f'2020-01-05,"{long_name}",B,1,0,Cup': "ok"}
    (tmp_path / "a.csv").write_text("\n".join([samples.HEADER, "", *lines]))
    validated = sorted(
        check_uploads(read_upload_folder(spark, str(tmp_path), 3)).collect()
    )
    assert {line.text: line.status for line in validated} == lines
    match_date = datetime.date(2020, 1, 5)
    assert validated[1][1:-1] == (
        4,
        3,
        "ok",
        match_date,
        'A, the "Owls"',
        " B ",
        2,
        -1,
        None,
    )
    assert validated[-1].home_team == 'x"' * 20_000


@pytest.fixture
def rows(spark):
    schema = f"k int, v string, {versioned.REMOVED} boolean"
    return lambda *pairs: spark.createDataFrame(
        [(k, v, v is None) for k, v in pairs], schema
    )


def test_versioned_table_upserts_and_deletes_by_key(store, rows, monkeypatch):
    monkeypatch.setattr(versioned, "_RUNS_PER_MERGE", 2)
    table = store.versioned("t", "k")
    batches = [
        [(1, "a"), (2, "a")],
        [(1, "b"), (3, "b")],
        [(1, None)],
        [(2, None)],
        [(1, "c")],
    ]
    for batch in batches:
        table.write(rows(*batch))
    assert to_sorted_rows(table.read(upto=2)) == [(2, "a"), (3, "b")]
    assert to_sorted_rows(table.read()) == [(1, "c"), (3, "b")]
    assert_same_rows(table.changes(after=1), rows((1, "c"), (2, None)))
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 2


def test_versioned_writes_are_atomic_and_idempotent(spark, store, rows):
    table = store.versioned("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(rows((1, "a")), 0)
    with pytest.raises(Exception, match="lost executor"):
        table.write(
            rows((2, "b")).selectExpr("k", "string(raise_error('lost executor')) AS v"),
            2,
        )
    assert to_sorted_rows(table.read()) == [(1, "a")]

    table.write(rows((1, "b")), 2)
    table.write(rows((9, "ignored")), 2)
    assert to_sorted_rows(table.read()) == [(1, "a"), (1, "b")]
    with pytest.raises(ValueError, match="cannot add 1"):
        table.write(rows((3, "late")), 1)


def test_loop_state_retains_two_tables_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    before = set(checkpoint_dir.glob("*/pass-*"))
    state = scratch.LoopState()
    for size in range(1, 5):
        assert state.store(spark.range(size)).count() == size
    assert len(set(checkpoint_dir.glob("*/pass-*")) - before) == 2


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    before = set(checkpoint_dir.glob("*/table-*"))
    result = scratch.materialize_and_cleanup(
        spark, lambda: scratch.materialize(spark.range(9)).filter("id < 4")
    )
    assert result.count() == 4
    assert len(set(checkpoint_dir.glob("*/table-*")) - before) == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
