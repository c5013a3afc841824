"""Ingest uploaded results files, loading valid lines as matches and quarantining the rest."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.jobs import prepare
from matchlytics.operators.matches import FIRST_YEAR
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.scaling.windows import with_running_sums
from matchlytics.schemas import RESULTS
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.store import Store
from matchlytics.sources.uploads import UploadFormat, check_uploads

log = logging.getLogger(__name__)

UPLOADED_MATCHES = "uploaded_matches"
QUARANTINED_LINES = "quarantined_lines"

_ID_BUCKETS = 1024


@dataclass(frozen=True)
class BuildReport:
    """Row counts for a build. ``matches_kept`` counts loaded matches that pass the year filter."""

    lines_loaded: int
    lines_quarantined: int
    matches_kept: int


def ingest_uploads(
    uploads: DataFrame, store: Store, upload_format: UploadFormat = UploadFormat()
) -> DataFrame:
    """Overwrite the match and quarantine tables, and return all lines with their validation status.

    Match ids are unique, deterministic, and stable when files with higher ids are added. Within a
    pool they increase with ``file_id`` and then ``line_no``, which orders same-day matches.
    """
    lines = materialize(check_uploads(uploads, upload_format))
    invalid_lines = lines.filter("status <> 'ok'").selectExpr(
        "file_id", "line_no", "pool_id", "status AS reason", "text"
    )
    counts = run_concurrently(
        store.spark,
        lambda: store.replace(
            UPLOADED_MATCHES, _assign_match_ids(lines, uploads.count())
        ).count(),
        lambda: store.replace(QUARANTINED_LINES, invalid_lines).count(),
    )
    log.info("Loaded %d matches and quarantined %d lines", *counts)
    return lines


def build_store(
    uploads: DataFrame,
    store: Store,
    date_format: str | None = None,
    first_year: int = FIRST_YEAR,
) -> BuildReport:
    """Ingest uploaded files and build the feature tables used for training and prediction.

    Dates may be ISO or in ``date_format``, and scores may be padded like ``3.00``.
    """
    with scratch_scope(store.spark):
        ingest_uploads(uploads, store, UploadFormat(date_format, padded_scores=True))
    prepare_report = prepare.prepare_match_file(
        store.path(UPLOADED_MATCHES), store, first_year
    )
    feature_report = prepare.build_feature_tables(
        store.path(prepare.PREPARED_MATCHES), store
    )
    report = BuildReport(
        prepare_report.raw_rows,
        store.read(QUARANTINED_LINES).count(),
        feature_report.matches,
    )
    log.info("Built the store: %s", report)
    return report


def _assign_match_ids(lines: DataFrame, n_files: int) -> DataFrame:
    """Hash pools into buckets, number each bucket's lines, and interleave ids across buckets."""
    bucket = F.expr(f"pmod(xxhash64(pool_id), {_ID_BUCKETS}) AS lane")
    line_counts = lines.groupBy("file_id", bucket).agg(
        F.max("line_no").alias("n_lines")
    )
    end_offsets = with_running_sums(
        line_counts, ["lane"], ["file_id"], {"so_far": F.col("n_lines")}, n_files
    )
    return (
        lines.filter("status = 'ok'")
        .join(end_offsets, "file_id")
        .selectExpr(
            "*", f"(so_far - n_lines + line_no) * {_ID_BUCKETS} + lane AS match_id"
        )
        .select(*RESULTS.names, "file_id", "line_no")
    )
