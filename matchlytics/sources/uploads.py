"""Strict line-by-line validation of uploaded CSV files.

Each upload has its own header, and invalid lines must be reported with a line number and reason.
Spark's CSV reader supports neither, so lines are split and validated with string expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import POOL
from matchlytics.sources.csv_syntax import split_fields, parse_header, parse_field_value
from matchlytics.sources.encodings import UTF_8, decode_bytes
from matchlytics.sources.scratch import materialize

REQUIRED_COLUMNS = [
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
]

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SCORE = r"\A(-?[0-9]+)(?:\.0)?\z"
_PADDED_SCORE = r"\A(-?[0-9]+)(?:\.0+)?\z"
_LINES_PER_BLOCK = 1024

_STATUS = """
    CASE WHEN width IS NULL OR array_min(positions) < 0 THEN 'missing_column'
         WHEN NOT well_encoded AND contains(text, '\ufffd') THEN 'bad_encoding'
         WHEN array_size(fields) IS DISTINCT FROM width THEN 'malformed'
         WHEN day IS NULL THEN 'bad_date'
         WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
         WHEN home_score IS NOT NULL AND home_goals IS NULL THEN 'bad_score'
         WHEN away_score IS NOT NULL AND away_goals IS NULL THEN 'bad_score'
         ELSE 'ok' END"""

# Maps each output match column to the parsed column that populates it for valid lines.
_TYPED_COLUMNS = {
    "match_date": "day",
    "home_team": "home_team",
    "away_team": "away_team",
    "home_score": "home_goals",
    "away_score": "away_goals",
    "tournament": "tournament",
}


@dataclass(frozen=True)
class UploadFormat:
    """Formats accepted in uploads in addition to ISO dates and scores like ``3`` or ``3.0``.

    ``date_format`` is a Spark pattern such as ``dd/MM/yyyy``; ``padded_scores`` allows ``3.00``.
    """

    date_format: str | None = None
    padded_scores: bool = False

    def date(self, text: Column) -> Column:
        """Parse a date, returning null if it is invalid or outside the years 1 to 9999."""
        iso_date = F.when(text.rlike(_DATE), text.try_cast("date"))
        if not self.date_format:
            return iso_date
        parsed = F.try_to_date(text, self.date_format)
        return F.when(
            F.year(parsed).between(1, 9999) & ~text.contains("+"), parsed
        ).otherwise(iso_date)

    def score(self, text: Column) -> Column:
        """Parse a score, returning null if it is not a valid 32-bit integer."""
        pattern = _PADDED_SCORE if self.padded_scores else _SCORE
        return F.regexp_extract(text, pattern, 1).try_cast("int")


def read_upload_folder(
    spark: SparkSession, path: str, pool_id: int, encoding: str = UTF_8
) -> DataFrame:
    """Read a folder of one pool's CSV files as an uploads table, using path hashes as file IDs."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(pool_id).cast("long").alias("pool_id"),
        F.col("_metadata.file_path").alias("file_name"),
        decode_bytes(F.col("value"), encoding).alias("body"),
    )


def assign_file_ids_by_name(uploads_df: DataFrame) -> DataFrame:
    """Reassign one pool's file IDs in file name order. File names must be unique."""
    ids_df = with_row_numbers(
        uploads_df.select(*POOL, "file_name"), POOL, {"file_id": ["file_name"]}
    )
    return uploads_df.drop("file_id").join(materialize(ids_df), [*POOL, "file_name"])


def check_uploads(
    uploads_df: DataFrame, upload_format: UploadFormat = UploadFormat()
) -> DataFrame:
    """Validate uploads, returning one row per non-empty data line with its ``text`` and ``status``.

    The status is the first failed check among ``missing_column``, ``bad_encoding``, ``malformed``,
    ``bad_date``, ``missing_team`` and ``bad_score``, or ``ok``. The typed match columns are
    populated only for ``ok`` lines.
    """
    raw_exprs = (
        f"get(fields, positions[{i}]) AS raw_{name}"
        for i, name in enumerate(REQUIRED_COLUMNS)
    )
    value_exprs = (
        f"{parse_field_value('raw_' + name)} AS {name}" for name in REQUIRED_COLUMNS
    )
    return (
        _extract_data_lines(uploads_df)
        .withColumn("fields", F.expr(split_fields("text")))
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", *value_exprs)
        .select(
            "*",
            upload_format.date(F.col("date")).alias("day"),
            upload_format.score(F.col("home_score")).alias("home_goals"),
            upload_format.score(F.col("away_score")).alias("away_goals"),
        )
        .withColumn("status", F.expr(_STATUS))
        .selectExpr(
            "file_id",
            "line_no",
            "pool_id",
            "status",
            *(
                f"if(status = 'ok', {value}, NULL) AS {name}"
                for name, value in _TYPED_COLUMNS.items()
            ),
            "text",
        )
    )


def _extract_data_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode uploads into data lines with the header ``width`` and required column ``positions``."""
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in REQUIRED_COLUMNS
    )
    body = F.regexp_replace(F.make_valid_utf8("body"), r"\A\uFEFF", "")
    file_cols = ["file_id", "pool_id", "positions", "width", "well_encoded"]
    lines_df = (
        uploads_df.withColumn("lines", F.split(body, r"\r?\n"))
        .withColumn("well_encoded", F.is_valid_utf8("body"))
        .withColumn("header", F.expr(parse_header("lines[0]")))
        .selectExpr(
            "*", f"array({positions}) AS positions", "array_size(header) AS width"
        )
        .selectExpr("*", "posexplode_outer(lines) AS (line_index, text)")
        .filter("line_index > 0 AND text <> ''")
        .selectExpr(*file_cols, "line_index + 1 AS line_no", "text")
    )
    # Repartition by blocks of lines so that a very large upload is validated by many tasks.
    return repartition_by_keys(
        lines_df, ["file_id", F.expr(f"line_no div {_LINES_PER_BLOCK}")]
    )
