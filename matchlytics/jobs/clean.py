"""Publish a validated results history for rating, and quarantine rejected rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.cleaning import (
    KEPT,
    STATUSES,
    with_status,
    with_unified_names,
)
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.updates import apply_updates
from matchlytics.scaling.joins import hash_joins
from matchlytics.schemas import RESULTS
from matchlytics.sources.scratch import (
    materialize,
    scratch_scope,
    materialize_and_cleanup,
)
from matchlytics.sources.store import Store

log = logging.getLogger(__name__)

CLEAN_HISTORY = "clean_history"
QUARANTINED_RESULTS = "quarantined_results"


def publish_clean_history(
    results: DataFrame, updates: DataFrame | None, store: Store
) -> dict[str, int]:
    """Apply updates, standardise names, quarantine rejected rows and compute Elo for the rest.

    Returns the row count per status. ``CLEAN_HISTORY`` holds the valid matches with their
    pre-match ratings, and its path can be passed to ``prepare_match_file``. It is overwritten last,
    so an interrupted run leaves the previous history intact.
    """
    spark = store.spark

    def merge_and_standardise() -> DataFrame:
        merged = (
            results if updates is None else materialize(apply_updates(results, updates))
        )
        return with_unified_names(merged.select(*RESULTS.names))

    # Updates, name mappings and duplicates are small relative to the history, so use hash joins
    # to avoid sorting the history for every join.
    with scratch_scope(spark), hash_joins(spark):
        records = materialize_and_cleanup(
            spark,
            lambda: with_status(materialize_and_cleanup(spark, merge_and_standardise)),
        )
        status_counts = dict.fromkeys(STATUSES, 0) | dict(
            records.groupBy("status").count().collect()
        )
        store.replace(QUARANTINED_RESULTS, records.filter(F.col("status") != KEPT))
        rated_matches = elo_ratings(
            records.filter(F.col("status") == KEPT), keep=RESULTS.names
        )
        store.replace(
            CLEAN_HISTORY, rated_matches.select(*RESULTS.names, "home_elo", "away_elo")
        )
    log.info("Published the clean history: %s", status_counts)
    return status_counts


def read_published_entries(store: Store) -> DataFrame:
    """Union the clean and quarantined rows, with ``status``, ``kept_match_id`` and any ratings."""
    status_cols = {"status": F.lit(KEPT), "kept_match_id": F.col("match_id")}
    history = store.read(CLEAN_HISTORY).withColumns(status_cols)
    return store.read(QUARANTINED_RESULTS).unionByName(
        history, allowMissingColumns=True
    )
