"""Ingestion of external CSV files, and CSV exports that round-trip losslessly."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import BRACKETS
from matchlytics.sources import folders
from matchlytics.sources.csv_lines import HeaderSpec, read_file_lines
from matchlytics.sources.csv_records import MAX_RECORD_LINES, split_records
from matchlytics.sources.csv_syntax import NULL_VALUES, parse_field_value
from matchlytics.sources.encodings import UTF_8
from matchlytics.sources.scratch import materialize, materialize_and_cleanup
from matchlytics.sources.tables import MissingColumnsError, scan_table

# Maps header names used by public results files to our column names.
HEADER_ALIASES = {
    "date": "match_date",
    "home_fifa_rank": "home_rank",
    "away_fifa_rank": "away_rank",
}

# Default ids for files without a pool or bracket column.
DEFAULT_POOL = 1
DEFAULT_BRACKET = 1

_ROWS_PER_PART = 2_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Exports write null as an empty field and the empty string as "". Setting a null token that never
# occurs stops the reader from confusing the two.
_EXPORT_READ_OPTIONS = {"multiLine": True, "lineSep": "\n", "nullValue": "\uffff\uffff"}


@dataclass(frozen=True)
class CsvReadOptions:
    """Options for reading external CSV files.

    ``date_format`` is a Spark pattern such as ``dd/MM/yyyy``; the default is ISO format.
    ``quarantine`` is called with the malformed rows, as ``file``, ``line_no``, ``reason`` and
    ``text``. Without it, a malformed row raises an error. The default ``line_end`` covers both
    LF and CRLF. Quoted fields may contain line breaks, up to ``max_record_lines`` lines per row.
    ``encoding`` may be a single-byte encoding, such as the ``cp1252`` common in spreadsheet exports.
    """

    date_format: str | None = None
    quarantine: Callable[[DataFrame], object] | None = None
    line_end: str = "\n"
    max_record_lines: int = MAX_RECORD_LINES
    encoding: str = UTF_8


class _OptionalColumns(NamedTuple):
    """Columns a file may omit: those with ``defaults``, and the sequence column ``numbered``.

    Generated sequence numbers may have gaps, unless they restart per value of the ``within`` column.
    """

    defaults: Mapping[str, int]
    numbered: str | None = None
    within: str | None = None


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header, preserving row order."""
    with folders.replacing(df.sparkSession, path) as staging_path:
        writer = df.write.mode("overwrite").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PART
        )
        writer.csv(staging_path, lineSep="\n")
        folders.mark(df.sparkSession, staging_path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvReadOptions = CsvReadOptions(),
) -> DataFrame:
    """Read the schema's columns by each file's own header; other columns are ignored.

    A folder made by ``write_csv`` comes back exactly as written, even if a later export was stopped
    while taking its place. In any other file, empty and ``NA`` fields are null, and whole numbers
    may be written ``2.00``. A row is unreadable if its quoting is broken, if it has too few or too
    many fields, if its bytes do not fit the encoding, or if a value does not fit its type. A broken
    quote costs only its own line, and a file of any size is read in parallel.
    """
    return _read(spark, path, schema, options, _OptionalColumns({}))


def read_matches_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvReadOptions = CsvReadOptions(),
) -> DataFrame:
    """Like ``read_csv``, for match files that may use ``HEADER_ALIASES`` or omit id columns.

    Without ``pool_id``, all matches form one pool. Without ``match_id``, increasing ids are assigned
    from 0 by file path and then row position, which determines the order of same-day matches.
    """
    return _read(
        spark,
        path,
        schema,
        options,
        _OptionalColumns({"pool_id": DEFAULT_POOL}, "match_id"),
    )


def read_matches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvReadOptions = CsvReadOptions(),
) -> DataFrame:
    """Read matches from Parquet, or from CSV (parsed only once) if the path has a CSV extension."""
    if not _is_csv(path):
        return scan_table(spark, path, schema)
    matches = read_matches_csv(spark, path, schema, options)
    is_export = folders.has_marker(spark, folders.resolve_readable_path(spark, path))
    return materialize(matches) if is_export else matches


def read_brackets(spark: SparkSession, path: str) -> DataFrame:
    """Read brackets. A CSV with only ``team_a`` and ``team_b`` is one bracket, in file order."""
    if not _is_csv(path):
        return scan_table(spark, path, BRACKETS)
    defaults = {"bracket_id": DEFAULT_BRACKET, "pool_id": DEFAULT_POOL}
    return _read(
        spark,
        path,
        BRACKETS,
        CsvReadOptions(),
        _OptionalColumns(defaults, "pair_no", "bracket_id"),
    )


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read any other input from CSV if the path has a CSV extension, otherwise from Parquet."""
    return (read_csv if _is_csv(path) else scan_table)(spark, path, schema)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvReadOptions,
    optional_cols: _OptionalColumns,
) -> DataFrame:
    path, null_values = folders.resolve_readable_path(spark, path), NULL_VALUES
    if folders.has_marker(spark, path):
        raw_df = spark.read.csv(
            path, **_CSV_OPTIONS, **_EXPORT_READ_OPTIONS, enforceSchema=False
        )
        if set(schema.names) <= set(raw_df.columns):
            return raw_df.select(*(_parse_field(field, None) for field in schema))
        null_values, options = [""], CsvReadOptions(quarantine=options.quarantine)

    header = HeaderSpec(
        schema.names, [*optional_cols.defaults, optional_cols.numbered], HEADER_ALIASES
    )

    def parse() -> DataFrame:
        lines = read_file_lines(spark, path, header, options.line_end, options.encoding)
        _require_headers(lines.files, header, path)
        records = split_records(lines, options.max_record_lines).filter(
            "line_no > 1 AND text <> ''"
        )
        typed_df = _cast_fields(
            _extract_fields(records, header, optional_cols, null_values),
            schema,
            options.date_format,
        )
        return _fill_sequence_column(typed_df, lines.files, header, optional_cols)

    parsed_df = materialize_and_cleanup(spark, parse)
    _quarantine_or_raise(
        parsed_df.filter("_fault IS NOT NULL").select("_fault.*"), options, path
    )
    return parsed_df.filter("_fault IS NULL").select(*schema.names)


def _require_headers(files: DataFrame, header: HeaderSpec, path: str) -> None:
    """Raise if a file lacks required columns. Empty files are skipped unless all are empty."""
    candidate = files.orderBy(
        F.isnull("positions"), F.isnotnull("width"), "file"
    ).first()
    if not candidate or candidate.width is None:
        positions = candidate and candidate.positions or [-1] * len(header.columns)
        missing_cols = [
            name for name, position in zip(header.columns, positions) if position < 0
        ]
        missing_required = ", ".join(
            name for name in missing_cols if name not in header.optional
        )
        source = candidate.file if candidate else path
        raise MissingColumnsError(
            f"{source} lacks required columns: {missing_required}"
        )


def _extract_fields(
    records: DataFrame,
    header: HeaderSpec,
    optional_cols: _OptionalColumns,
    null_values: Sequence[str],
) -> DataFrame:
    """Extract each expected column as a string, with source record metadata in ``_entry``."""
    raw_exprs, value_cols = [], []
    for index, name in enumerate(header.columns):
        raw_exprs.append(f"get(fields, positions[{index}]) AS _{index}")
        value_expr = parse_field_value(f"_{index}", null_values)
        if name in optional_cols.defaults:
            value_expr = (
                f"if(_{index} IS NULL, '{optional_cols.defaults[name]}', {value_expr})"
            )
        value_cols.append(F.expr(value_expr).alias(name))
    metadata_expr = "struct(file, line_no, ordinal, kind, text) AS _entry"
    return records.selectExpr(metadata_expr, *raw_exprs).select("_entry", *value_cols)


def _cast_fields(
    df: DataFrame, schema: StructType, date_format: str | None
) -> DataFrame:
    """Cast fields to the schema, adding ``_ordinal`` and, for malformed rows, ``_fault``."""
    values = [_parse_field(field, date_format) for field in schema]
    reason = F.when(F.col("_entry.kind") != "record", F.col("_entry.kind"))
    for field, value in zip(schema, values):
        reason = reason.when(
            F.col(field.name).isNotNull() & value.isNull(), f"bad_{field.name}"
        )
    error_expr = "struct(_entry.file, _entry.line_no, _reason AS reason, _entry.text)"
    return df.select(*values, "_entry", reason.alias("_reason")).select(
        *schema.names,
        F.expr("_entry.ordinal AS _ordinal"),
        F.expr(f"if(_reason IS NULL, NULL, {error_expr}) AS _fault"),
    )


def _parse_field(field: StructField, date_format: str | None) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        decimal_value = value.try_cast("decimal(38, 18)")
        integer_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(field.dataType)
        )
        parsed = F.when(value.contains("."), integer_value).otherwise(
            value.try_cast(field.dataType)
        )
        return parsed.alias(field.name)
    if isinstance(field.dataType, DateType) and date_format:
        return F.try_to_date(value, date_format).alias(field.name)
    return value.try_cast(field.dataType).alias(field.name)


def _fill_sequence_column(
    df: DataFrame, files: DataFrame, header: HeaderSpec, optional_cols: _OptionalColumns
) -> DataFrame:
    """Generate the sequence column if the files omit it."""
    if not (name := optional_cols.numbered):
        return df
    has_column = F.col("positions")[header.columns.index(name)] >= 0
    in_all_files, in_any_file = files.agg(
        F.every(has_column), F.some(has_column)
    ).first()
    if in_all_files:
        return df
    if in_any_file:
        raise MissingColumnsError(f"Some files have {name} and others lack it")
    sequence_number = F.col("_ordinal")
    data_type = df.schema[name].dataType
    if optional_cols.within:
        df = with_row_numbers(
            materialize(df), [optional_cols.within], {"_place": ["_ordinal"]}
        )
        sequence_number = F.col("_place") - 1
    return df.withColumn(name, sequence_number.cast(data_type))


def _quarantine_or_raise(
    malformed_df: DataFrame, options: CsvReadOptions, path: str
) -> None:
    if options.quarantine:
        options.quarantine(malformed_df)
    elif row := malformed_df.orderBy("file", "line_no").first():
        first_error = (
            f"{row.reason} on line {row.line_no} of {row.file}: {row.text:.200}"
        )
        raise ValueError(
            f"{path} has {malformed_df.count()} unreadable rows; {first_error}"
        )
