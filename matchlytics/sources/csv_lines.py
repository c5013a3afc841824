"""Read the physical lines of CSV files, with line numbers and per-file header metadata.

Lines have these columns:

* ``file`` and the 1-based ``line_no``, where line 1 is the header;
* ``text``, and the ``line_end`` that followed it;
* ``width``, the number of header fields, or null if the header is invalid;
* ``positions``, the index of each expected column in the file, or -1 if it is missing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import broadcast_if_small
from matchlytics.scaling.windows import with_running_sums
from matchlytics.sources.csv_syntax import parse_header
from matchlytics.sources.encodings import UTF_8, decode_bytes
from matchlytics.sources.scratch import materialize

LINE = ["file", "line_no"]

_SPLIT = ["file", "split"]
_LINES_PER_BLOCK = 1024


@dataclass(frozen=True)
class HeaderSpec:
    """The expected ``columns``. A header is invalid if it lacks one that is not ``optional``.

    ``aliases`` maps alternative header names to canonical column names.
    """

    columns: Sequence[str]
    optional: Sequence[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def bind(self, df: DataFrame, header_col: str) -> DataFrame:
        """Replace the header text in ``header_col`` with its ``width`` and ``positions``."""

        def find_position(column: str) -> Column:
            names = [
                column,
                *(
                    alias
                    for alias, canonical in self.aliases.items()
                    if canonical == column
                ),
            ]
            candidates = (
                F.nullifzero(F.array_position(header_col, name)) for name in names
            )
            return (F.coalesce(*candidates, F.lit(0)) - 1).cast("int")

        required_positions = [
            find_position(name) for name in self.columns if name not in self.optional
        ]
        is_complete = F.array_min(F.array(F.lit(0), *required_positions)) >= 0
        metadata_cols = {
            "width": F.when(is_complete, F.array_size(header_col)),
            "positions": F.array(*map(find_position, self.columns)),
        }
        return (
            df.withColumn(header_col, F.expr(parse_header(header_col)))
            .withColumns(metadata_cols)
            .drop(header_col)
        )


class Lines(NamedTuple):
    """All lines in ``rows`` (cheap to rescan), and per-file header metadata in ``files``."""

    rows: DataFrame
    files: DataFrame


def read_file_lines(
    spark: SparkSession,
    path: str,
    header: HeaderSpec,
    line_end: str = "\n",
    encoding: str = UTF_8,
) -> Lines:
    """Read the lines of a file, directory or glob. Large files use one task per input split.

    By default, both LF and CRLF end a line. Each task numbers the lines of its own split, and only
    the split sizes are aggregated, so no lines are shuffled. ``ordinal`` is the 0-based index of
    non-header lines, ordered by file path and then position.
    """
    source = spark.read.text(path, lineSep=line_end)
    location_cols = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    raw_lines = source.select(
        *location_cols, decode_bytes(F.col("value"), encoding)
    ).toDF(*_SPLIT, "row", "value")
    raw_lines = materialize(
        raw_lines.withColumns(_split_line_ending(F.col("value"), F.lit(line_end))).drop(
            "value"
        )
    )

    splits = materialize(
        raw_lines.groupBy(*_SPLIT).agg(F.expr("count(*) size"), F.expr("min(row) top"))
    )
    n_splits = splits.count()
    header_row_ids = broadcast_if_small(
        splits.filter("split = 0").selectExpr("top AS row"), n_splits
    )
    first_lines = (
        raw_lines.filter("split = 0")
        .join(header_row_ids, "row")
        .select("file", _strip_bom("text"))
    )
    # Reject headers containing CR; otherwise a file with CR-only line endings would appear empty.
    first_lines = first_lines.withColumn(
        "text", F.expr(r"if(contains(text, '\r'), NULL, text)")
    )
    headers = materialize(header.bind(first_lines, "text"))

    file_offsets = with_running_sums(
        splits, ["file"], ["split"], {"in_file": F.col("size")}, n_splits
    )
    path_order = [F.url_decode("file"), *_SPLIT]
    n_data_lines = F.expr("size - int(split = 0)")
    single_group = file_offsets.withColumn("input", F.lit(0))
    global_offsets = with_running_sums(
        single_group, ["input"], path_order, {"overall": n_data_lines}, n_splits
    )
    split_metadata = broadcast_if_small(
        materialize(global_offsets.join(headers, "file")), n_splits
    )
    numbered_lines = raw_lines.join(split_metadata, _SPLIT).selectExpr(
        "file",
        "in_file - size + row - top + 1 AS line_no",
        "overall - size + row - top AS ordinal",
        *("text", "line_end", "width", "positions"),
    )
    input_files = spark.createDataFrame(zip(source.inputFiles()), "file string")
    return Lines(numbered_lines, input_files.join(headers, "file", "full"))


def split_body_lines(files: DataFrame, header: HeaderSpec) -> Lines:
    """Split a table with one ``body`` per ``file`` into lines; a null body yields none.

    Lines are repartitioned in blocks so that a very large body is validated by many tasks.
    """
    bodies = files.select("file", F.split(_strip_bom("body"), "\n").alias("lines"))
    bodies = bodies.withColumn("n_ended", F.array_size("lines") - 1)

    def build_line_columns(index: Column, value: Column) -> dict[str, Column]:
        return _split_line_ending(
            value, F.when(index < F.col("n_ended"), "\n").otherwise("")
        )

    first_line = build_line_columns(F.lit(0), F.col("lines")[0])["text"]
    with_headers = header.bind(bodies.withColumn("header", first_line), "header")
    numbered_lines = (
        with_headers.selectExpr("*", "posexplode_outer(lines) AS (index, value)")
        .filter("index < n_ended OR value <> ''")
        .withColumns(
            {
                "line_no": F.expr("index + 1L"),
                **build_line_columns(F.col("index"), F.col("value")),
            }
        )
        .select(*LINE, "text", "line_end", "width", "positions")
    )
    blocks = repartition_by_keys(
        numbered_lines, ["file", F.expr(f"line_no div {_LINES_PER_BLOCK}")]
    )
    return Lines(materialize(blocks), with_headers.select("file", "width", "positions"))


def _strip_bom(name: str) -> Column:
    return F.regexp_replace(name, r"\A\uFEFF", "").alias(name)


def _split_line_ending(value: Column, line_end: Column) -> dict[str, Column]:
    """Return ``text`` and ``line_end`` columns, treating a CR before LF as part of the ending."""
    is_crlf = line_end.isin("\n") & value.endswith("\r")
    # Trim by bytes: an invalid byte followed by the CR could be counted as a single character.
    stripped = F.substring(value.cast("binary"), 1, F.octet_length(value) - 1).cast(
        "string"
    )
    return {
        "text": F.when(is_crlf, stripped).otherwise(value),
        "line_end": F.when(is_crlf, "\r\n").otherwise(line_end),
    }
