"""Test parallel CSV record splitting against a sequential parser. All files are synthetic."""

import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlytics import cli
from matchlytics.jobs import prepare, reconcile
from matchlytics.schemas import RESULTS
from matchlytics.sources import csv_records
from matchlytics.sources.csv_files import (
    CsvReadOptions,
    read_brackets,
    read_matches,
    write_csv,
)
from matchlytics.sources.csv_lines import HeaderSpec, split_body_lines, read_file_lines
from matchlytics.sources.csv_records import UnclosedQuoteError, split_records
from matchlytics.sources.tables import MissingColumnsError
from tests.compare import to_sorted_rows
from tests.samples import HEADER

ENTRY_COLUMNS = ["line_no", "n_lines", "kind = 'record'", "text"]


def find_record_end(body, offset, n_columns):
    """Scan the record starting at ``offset`` and return its end offset, or None if malformed."""
    n_fields, state = 1, "start"
    for position in range(offset, len(body)):
        char = body[position]
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif body.startswith(("\n", "\r\n"), position):
            return position if n_fields == n_columns else None
        elif char == ",":
            n_fields, state = n_fields + 1, "start"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            state = "plain"
    return len(body) if n_fields == n_columns and state != "quoted" else None


def parse_sequentially(body, n_columns):
    """Yield the ``ENTRY_COLUMNS`` values for each record and malformed line after the header."""
    offset, line_no = body.index("\n") + 1, 2
    while offset < len(body):
        line = re.match(r"(.*?)(\r?\n|\Z)", body[offset:], re.DOTALL)[1]
        end = find_record_end(body, offset, n_columns) if line else None
        text = line if end is None else body[offset:end]
        if line:
            yield line_no, text.count("\n") + 1, end is not None, text
        line_no += text.count("\n") + 1
        offset = body.find("\n", offset + len(text)) + 1 or len(body)


def noise(seed, n_tokens):
    tokens = [
        '"',
        '"',
        '""',
        ",",
        '","',
        '",',
        ',"',
        "x",
        "é",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "x\ry",
    ]
    return "a,b\n" + "".join(random.Random(seed).choices(tokens, k=n_tokens))


def found(lines, *columns, **options):
    entries_df = split_records(lines, **options)
    assert entries_df.agg(F.sum("n_lines")).first()[0] == lines.rows.count()
    return to_sorted_rows(
        entries_df.filter("kind NOT IN ('header', 'blank')").selectExpr(
            *columns, *ENTRY_COLUMNS
        )
    )


def test_split_records_matches_sequential_parser_on_random_input(spark):
    # Each of these lines could both end a record and begin the next one.
    ambiguous_bodies = (
        "a,b\n" + '",x"",","\n' * 9,
        "a,b\n" + '","""\n' * 7 + '"\n' * 5 + "\r",
    )
    bodies = [*ambiguous_bodies, *(noise(seed, seed % 80) for seed in range(1500))]
    expected = [
        (i, *entry)
        for i, body in enumerate(bodies)
        for entry in parse_sequentially(body, 2)
    ]
    assert sum(entry[2] > 1 for entry in expected) > 200
    files_df = spark.createDataFrame(enumerate(bodies), "file long, body string")
    assert found(
        split_body_lines(files_df, HeaderSpec(["a"])), "file"
    ) == to_sorted_rows(expected)


def test_multi_partition_read_matches_sequential_parser(
    spark, tmp_path, configure, limit_groups, monkeypatch
):
    body = (
        noise(1, 12_000) + '\n"x"y"\nstart,"' + "long\r\n\n" * 800 + 'end"\nlast,"open'
    )
    (tmp_path / "in.csv").write_bytes(body.encode())
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lines = read_file_lines(spark, str(tmp_path / "in.csv"), HeaderSpec(["b"]))
    assert len(lines.rows.inputFiles()) > 10

    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    limit_groups(300)
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_ROWS", 0)
    expected = list(parse_sequentially(body, 2))
    assert expected[-2][1:3] == (1601, True)
    assert found(lines) == to_sorted_rows(expected)


def test_exceeding_max_record_lines_rejects_only_lines_with_unbalanced_quotes(spark):
    body = 'a,b\n1,"x\n2,y\n3,z"\n'
    lines = split_body_lines(
        spark.createDataFrame([(1, body)], "file int, body string"), HeaderSpec(["a"])
    )
    expected = [(2, 1, False, '1,"x'), (3, 1, True, "2,y"), (4, 1, False, '3,z"')]
    assert found(lines, max_record_lines=2) == expected


def test_unclosed_quote_in_any_field_rejects_only_one_row(spark, store, tmp_path):
    (input_dir := tmp_path / "results.csv").mkdir()
    for field_index in (0, 2, 5):
        rows = [["2020-01-05", "A", '"B, C"', str(i), "0", "Cup"] for i in range(1000)]
        rows[9][2], rows[500][5] = "B", '"Two\nLines"'
        rows[9][field_index] = f'"{rows[9][field_index]}'
        (input_dir / f"{field_index}.csv").write_text(
            "\n".join([HEADER, *map(",".join, rows)])
        )
    report = prepare.prepare_match_file(str(input_dir), store)
    assert (report.raw_rows, report.rows_kept, report.rows_unreadable) == (
        3 * 999,
        3 * 999,
        3,
    )
    bad_rows = store.read(prepare.UNREADABLE_RESULTS).collect()
    errors = sorted((Path(row.file).name, row.line_no, row.reason) for row in bad_rows)
    assert errors == [
        (f"{field_index}.csv", 11, "unclosed_quote") for field_index in (0, 2, 5)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (input_dir := tmp_path / "results.csv").mkdir()
    (input_dir / "0.csv").touch()
    (input_dir / "a.csv").write_text(f"{HEADER}\n\n2020-01-05,A,B,1,0,Cup\n")
    reordered_body = "pool_id,tournament,away_score,home_score,away_team,home_team,match_date\n7,,2,3,D,C,\n"
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(reordered_body.encode()))
    matches_df = read_matches(spark, str(input_dir), RESULTS).orderBy("match_id")
    actual = matches_df.select("pool_id", "home_team", "home_score").collect()
    assert actual == [(1, "A", 1), (7, "C", 3)]

    (input_dir / "c.csv").write_text(f"match_id,{HEADER}\n")
    with pytest.raises(MissingColumnsError, match="others lack it"):
        read_matches(spark, str(input_dir), RESULTS)


def test_cr_line_endings_are_rejected_unless_configured(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(f"{HEADER},city\r2020-01-05,A,B,1,0,Cup,X\r".encode())
    with pytest.raises(MissingColumnsError):
        read_matches(spark, str(path), RESULTS)
    assert (
        read_matches(spark, str(path), RESULTS, CsvReadOptions(line_end="\r")).count()
        == 1
    )


def test_pairs_are_numbered_without_gaps_in_each_bracket(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'bracket_id,team_a,team_b\n5,"A\nB",C\n\n6,D,E\n5,F,G\n'
    )
    pairs_df = read_brackets(spark, str(tmp_path / "in.csv"))
    assert to_sorted_rows(pairs_df) == [
        (5, 1, 0, "A\nB", "C"),
        (5, 1, 1, "F", "G"),
        (6, 1, 0, "D", "E"),
    ]
    write_csv(
        spark.sql("SELECT 'NA' AS team_a, '' AS team_b"), str(tmp_path / "out.csv")
    )
    assert to_sorted_rows(read_brackets(spark, str(tmp_path / "out.csv"))) == [
        (1, 1, 0, "NA", "")
    ]


def test_reconciliation_accounts_for_every_line_of_every_file(store, tmp_path):
    files = {
        "a fine é.csv": f'\ufeff{HEADER}\r\n\r\nsoon,"Two\r\n""Lines""",B,x,,Cup\r\n',
        "damaged.csv": f'{HEADER}\n2020-01-05,A,B,1,0,Cup\nA,B\n2020-01-05,A,B,1,0,"Cup\n\n',
        "empty.csv": "",
        "refused.csv": "date,home_team\n\n2020-01-05,A",
    }
    (input_dir := tmp_path / "files").mkdir()
    for name, body in files.items():
        (input_dir / name).write_bytes(body.encode())
    with pytest.raises(
        UnclosedQuoteError, match="damaged.csv has an unclosed quote on line 4"
    ):
        reconcile.reconcile_files(str(input_dir), store, strict=True)
    assert not Path(store.root).exists()

    cli.main(["reconcile", str(input_dir), "--store", store.root])
    assert store.read(reconcile.FILE_VERDICTS).orderBy("file").drop(
        "file"
    ).collect() == [
        ("ok", 4, 1, 0, 3, None),
        ("damaged", 5, 1, 2, 2, 3),
        ("empty", 0, 0, 0, 0, None),
        ("refused", 3, 0, 1, 2, 3),
    ]
    records_df = store.read(reconcile.RESULT_RECORDS).select(
        "line_no", "date", "home_team"
    )
    assert to_sorted_rows(records_df) == [
        (2, "2020-01-05", "A"),
        (3, "soon", 'Two\r\n"Lines"'),
    ]
    rejected_df = store.read(reconcile.BROKEN_LINES).select("line_no", "reason", "text")
    assert to_sorted_rows(rejected_df) == [
        (3, "malformed", "A,B"),
        (3, "refused_header", "2020-01-05,A"),
        (4, "unclosed_quote", '2020-01-05,A,B,1,0,"Cup'),
    ]
