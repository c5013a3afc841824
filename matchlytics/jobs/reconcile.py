"""Reconcile results files line by line, so that malformed quoting cannot cause silent data loss."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.sources.csv_lines import (
    LINE,
    HeaderSpec,
    Lines,
    split_body_lines,
    read_file_lines,
)
from matchlytics.sources.csv_records import (
    file_verdicts,
    is_malformed,
    require_closed_quotes,
    split_records,
)
from matchlytics.sources.csv_syntax import unquote_field
from matchlytics.sources.encodings import UTF_8
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.store import Store
from matchlytics.sources.uploads import REQUIRED_COLUMNS

log = logging.getLogger(__name__)

RESULT_RECORDS = "result_records"
BROKEN_LINES = "broken_lines"
FILE_VERDICTS = "file_verdicts"

_HEADER = HeaderSpec(REQUIRED_COLUMNS)


def reconcile_files(
    path: str, store: Store, strict: bool = False, encoding: str = UTF_8
) -> DataFrame:
    """Write the records, malformed lines and validation summary of each CSV file at ``path``.

    Returns the summaries (see ``file_verdicts``). Each record includes its file, line number, full
    text, and the raw, unvalidated values of the required columns. If ``strict``, an unclosed quote
    raises an error that reports the file and line, and nothing is written.
    """
    with scratch_scope(store.spark):
        return _reconcile(
            read_file_lines(store.spark, path, _HEADER, encoding=encoding),
            store,
            strict,
        )


def reconcile_uploads(
    uploads: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Like ``reconcile_files``, but for a table of uploads, using ``file_id`` as the ``file``."""
    with scratch_scope(store.spark):
        bodies = uploads.selectExpr("file_id AS file", "body")
        return _reconcile(split_body_lines(bodies, _HEADER), store, strict)


def _reconcile(lines: Lines, store: Store, strict: bool) -> DataFrame:
    field_values = F.expr(
        f"transform(positions, place -> {unquote_field('get(fields, place)')})"
    )
    parsed = split_records(lines).withColumn("cells", field_values)
    parsed = materialize(
        parsed.select(*LINE, "n_lines", "width", "kind", "text", "cells")
    )
    if strict:
        require_closed_quotes(parsed)

    required_cols = (
        F.col("cells")[i].alias(name) for i, name in enumerate(REQUIRED_COLUMNS)
    )
    records = parsed.filter("kind = 'record'").select(
        *LINE, "n_lines", *required_cols, "text"
    )
    malformed_lines = parsed.filter(is_malformed()).selectExpr(
        *LINE, "kind AS reason", "text"
    )
    *counts, file_summaries = run_concurrently(
        store.spark,
        lambda: store.replace(RESULT_RECORDS, records).count(),
        lambda: store.replace(BROKEN_LINES, malformed_lines).count(),
        lambda: store.replace(FILE_VERDICTS, file_verdicts(lines, parsed)),
    )
    log.info("Stored %d records and quarantined %d lines", *counts)
    return file_summaries
