"""Parse CSV records from physical lines in parallel, recovering from unbalanced quotes.

The result matches a sequential parse of each file: try to parse a record from the next line; if it
is malformed or has the wrong field count, reject only that line and continue with the next.

No task needs a sequential scan, though. A record spans multiple lines only if its first line has an
odd quote count, and it can then end only on the file's next such line. These odd-quote lines, which
are usually rare, are paired with their successors, and each pair's line range is concatenated and
validated. If two valid pairs share a line, the earlier one takes precedence. All remaining lines
are classified individually within their input partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.joins import MAX_BROADCAST_ROWS
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.sources.csv_lines import LINE, Lines
from matchlytics.sources.csv_syntax import split_fields
from matchlytics.sources.scratch import materialize

MAX_RECORD_LINES = 100_000

# A line's fields if it ends (opening) or starts (closing) inside a quoted field; otherwise null.
_AS_OPENING = split_fields("""text || '"'""")
_AS_CLOSING = split_fields("""'"' || text""")

_KIND = f"""
    CASE WHEN line_no = 1 THEN 'header'
         WHEN text = '' THEN 'blank'
         WHEN width IS NULL THEN 'refused_header'
         WHEN NOT is_valid_utf8(text) THEN 'bad_encoding'
         WHEN array_size(fields) = width THEN 'record'
         WHEN {_AS_OPENING} IS NOT NULL THEN 'unclosed_quote'
         ELSE 'malformed' END"""


class UnclosedQuoteError(ValueError):
    """Raised when a line opens a quoted field that no valid record closes."""


def split_records(lines: Lines, max_record_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Group physical lines into *entries*, with each line belonging to exactly one entry.

    An entry has the columns of its first line, plus ``n_lines``, the full ``text``, the raw
    ``fields`` (quotes preserved) and a ``kind``: ``header``, ``blank`` or ``record`` if valid,
    otherwise ``refused_header``, ``bad_encoding``, ``unclosed_quote`` or ``malformed``. Only
    records, including badly encoded ones, can span multiple lines. A record must fit in one row, so
    a quote still open after ``max_record_lines`` is treated as unclosed and the following lines are
    parsed independently. Undecodable bytes in ``text`` are replaced with U+FFFD.
    """
    entries_df = lines.rows.withColumn("n_lines", F.lit(1).cast("long"))
    if (multiline_df := _multiline_records(lines.rows, max_record_lines)) is not None:
        consumed_df = _explode_spans(
            multiline_df.selectExpr("file", "line_no AS first", "n_lines")
        )
        entries_df = entries_df.join(consumed_df, LINE, "anti").unionByName(
            multiline_df
        )
    derived_cols = {"kind": F.expr(_KIND), "text": F.make_valid_utf8("text")}
    return entries_df.withColumn("fields", F.expr(split_fields("text"))).withColumns(
        derived_cols
    )


def is_malformed() -> Column:
    """Return a predicate matching data entries that are not valid records."""
    return ~F.col("kind").isin("header", "blank", "record")


def require_closed_quotes(entries_df: DataFrame) -> None:
    """Raise for the first line with an unclosed quote, e.g. in a file truncated mid-field."""
    unclosed = (
        entries_df.filter("kind = 'unclosed_quote'")
        .select(*LINE)
        .orderBy(*LINE)
        .first()
    )
    if unclosed:
        raise UnclosedQuoteError(
            "File {} has an unclosed quote on line {}".format(*unclosed)
        )


def file_verdicts(lines: Lines, entries_df: DataFrame) -> DataFrame:
    """Return the ``status``, line counts and ``first_broken_line`` for each ``file``.

    ``n_lines`` equals ``n_records + n_broken + n_other``, where ``n_other`` counts header, blank
    and continuation lines. The status is ``empty`` if the file has no lines, ``refused`` if its
    header was rejected, ``damaged`` if it has an invalid line, and ``ok`` otherwise.
    """
    stats_df = entries_df.groupBy("file").agg(
        F.sum("n_lines").alias("n_lines"),
        F.expr("count_if(kind = 'record') AS n_records"),
        F.count_if(is_malformed()).alias("n_broken"),
        F.min(F.when(is_malformed(), F.col("line_no"))).alias("first_broken_line"),
        F.max("width").alias("width"),
    )
    status_expr = """
        CASE WHEN n_lines = 0 THEN 'empty' WHEN width IS NULL THEN 'refused'
             WHEN n_broken > 0 THEN 'damaged' ELSE 'ok' END AS status"""
    count_cols = ["n_lines", "n_records", "n_broken"]
    n_other_expr = "n_lines - n_records - n_broken AS n_other"
    return (
        lines.files.select("file")
        .join(stats_df, "file", "left")
        .fillna(0, count_cols)
        .selectExpr("file", status_expr, *count_cols, n_other_expr, "first_broken_line")
    )


def _multiline_records(lines: DataFrame, max_lines: int) -> DataFrame | None:
    """Materialize the multiline records, or return None if no pair of lines could form one."""
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    odd_quote_df = materialize(
        lines.filter("""line_no > 1 AND width IS NOT NULL AND contains(text, '"')""")
        .filter(quote_count % 2 == 1)
        .selectExpr(
            *LINE,
            "width",
            f"array_size({_AS_OPENING}) opens",
            f"array_size({_AS_CLOSING}) closes",
        )
    )
    n_odd, n_opening, n_closing = odd_quote_df.agg(
        *map(F.count, ["*", "opens", "closes"])
    ).first()
    if not (n_opening and n_closing):
        return None

    odd_quote_df = materialize(
        with_row_numbers(odd_quote_df, ["file"], {"odd_no": ["line_no"]}, n_odd)
    )
    next_df = odd_quote_df.selectExpr(
        "file", "odd_no - 1 AS odd_no", "line_no AS last", "closes"
    )
    pairs_df = materialize(
        odd_quote_df.drop("closes")
        .join(next_df, ["file", "odd_no"])
        .filter(f"opens + closes - 1 <= width AND last - line_no < {max_lines}")
        .selectExpr(
            "file", "odd_no", "line_no AS first", "last - line_no + 1 AS n_lines"
        )
    )
    valid_df = _assemble_records(lines, pairs_df).filter(
        f"array_size({split_fields('text')}) = width"
    )

    # Consecutively numbered valid pairs overlap, forming a chain (gaps and islands). Keep every
    # other pair in each chain, as a sequential parser would.
    ranked_df = with_row_numbers(valid_df, ["file"], {"rank": ["odd_no"]}, n_odd)
    chains_df = ranked_df.withColumn("chain", F.expr("odd_no - rank"))
    numbered_df = with_row_numbers(
        chains_df, ["file", "chain"], {"link": ["odd_no"]}, n_odd
    )
    return materialize(
        numbered_df.filter("link % 2 = 1").select(*lines.columns, "n_lines")
    )


def _assemble_records(lines: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Concatenate each pair's line range into its first row, preserving inner line endings."""
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, piece)))"
    return (
        lines.join(_explode_spans(pairs_df), LINE)
        .withColumn(
            "piece", F.expr("if(line_no < first + n_lines - 1, text || line_end, text)")
        )
        .groupBy("file", "odd_no", "n_lines")
        .agg(
            F.min_by(F.struct(*lines.columns), "line_no").alias("top"),
            F.expr(f"array_join({sorted_lines_expr}.piece, '') AS whole"),
        )
        .select("top.*", "odd_no", "n_lines", "whole")
        .drop("text")
        .withColumnRenamed("whole", "text")
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into ``n_lines`` rows starting at ``first``, and add a join hint."""
    exploded_df = spans.withColumn(
        "line_no", F.expr("explode(sequence(first, first + n_lines - 1))")
    )
    n_rows = spans.agg(F.sum("n_lines")).first()[0] or 0
    # The planner cannot estimate the exploded size, so always set the join strategy explicitly.
    return exploded_df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")
