"""Test reading non-UTF-8 results files. The files and their invalid bytes are synthetic."""

import pytest
from pyspark.sql import functions as F

from matchlytics.jobs.reconcile import reconcile_files
from matchlytics.schemas import RESULTS
from matchlytics.sources.csv_files import CsvReadOptions, read_matches_csv
from matchlytics.sources.encodings import decode_bytes
from matchlytics.sources.uploads import check_uploads, read_upload_folder

HEADER = "date,home_team,away_team,home_score,away_score,tournament"
MATCHES = [
    ("Peru", "Chile", "Cup"),
    ("Curaçao", "Peru", "Cup"),
    ("Chile", "Peru", "Coupe d’été"),
    ("Peru", "Mali", 'Trophée\r\n"doré"'),
    ("Mali", "Peru", "Cup"),
]


@pytest.fixture
def results_file(tmp_path):
    def quote_field(value):
        return '"{}"'.format(value.replace('"', '""')) if '"' in value else value

    lines = [
        f"2020-01-01,{home},{away},1,0,{quote_field(tournament)}"
        for home, away, tournament in MATCHES
    ]
    path = tmp_path / "results.csv"
    path.write_bytes("\r\n".join([HEADER, *lines, ""]).encode("cp1252"))
    return str(path)


def collect_matches(spark, path, options):
    matches_df = read_matches_csv(spark, path, RESULTS, options).orderBy("match_id")
    return matches_df.select("home_team", "away_team", "tournament").collect()


@pytest.mark.parametrize(
    "encoding", ["utf8", "ascii", "latin-1", "cp1252", "cp1250", "koi8-r"]
)
def test_decoding_matches_python_for_every_byte(spark, encoding):
    def decode_in_python(line):
        try:
            return line.decode(encoding)
        except UnicodeDecodeError:
            return None

    lines = [b"", "Á日".encode(), *(bytes([97, byte, 98]) for byte in range(256))]
    lines_df = spark.createDataFrame(zip(lines), "line binary")
    decoded_col = F.try_validate_utf8(
        decode_bytes(F.col("line").cast("string"), encoding)
    )
    assert [row[0] for row in lines_df.select(decoded_col).collect()] == list(
        map(decode_in_python, lines)
    )


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037", "hex", "no such"])
def test_rejects_unsupported_encodings(spark, encoding):
    with pytest.raises(ValueError, match=encoding):
        decode_bytes(F.col("line"), encoding)


def test_reads_file_with_specified_encoding(spark, results_file):
    assert (
        collect_matches(spark, results_file, CsvReadOptions(encoding="windows-1252"))
        == MATCHES
    )


def test_undecodable_rows_are_quarantined_or_raise(spark, results_file):
    bad_rows = []
    options = CsvReadOptions(
        quarantine=lambda df: bad_rows.extend(df.orderBy("line_no").collect())
    )
    assert collect_matches(spark, results_file, options) == [MATCHES[0], MATCHES[-1]]
    assert [(row.line_no, row.reason) for row in bad_rows] == [
        (n, "bad_encoding") for n in (3, 4, 5)
    ]
    assert bad_rows[0].text == "2020-01-01,Cura\ufffdao,Peru,1,0,Cup"
    with pytest.raises(ValueError, match="3 unreadable rows; bad_encoding on line 3"):
        collect_matches(spark, results_file, CsvReadOptions())


def test_non_utf8_file_is_reported_damaged_unless_encoding_is_specified(
    store, results_file
):
    def get_file_summary(**options):
        summary_df = reconcile_files(results_file, store, **options)
        return summary_df.select("status", "n_lines", "n_records", "n_broken").first()

    assert get_file_summary() == ("damaged", 7, 2, 3)
    assert get_file_summary(encoding="cp1252") == ("ok", 7, 5, 0)


def test_invalid_byte_in_upload_rejects_only_its_line(spark, tmp_path):
    lines = (
        b"2020-01-01,%s,Peru,1,0,Cup" % team
        for team in (b"Mali", b"Cura\xe7ao", b"X\x81")
    )
    (tmp_path / "upload.csv").write_bytes(b"\n".join([HEADER.encode(), *lines, b""]))

    def collect_line_statuses(encoding):
        uploads = read_upload_folder(spark, str(tmp_path), 1, encoding)
        return (
            check_uploads(uploads)
            .orderBy("line_no")
            .select("status", "home_team")
            .collect()
        )

    assert collect_line_statuses("utf-8") == [
        ("ok", "Mali"),
        ("bad_encoding", None),
        ("bad_encoding", None),
    ]
    assert collect_line_statuses("cp1252") == [
        ("ok", "Mali"),
        ("ok", "Curaçao"),
        ("bad_encoding", None),
    ]
