"""Build the prepared match file from raw results, and the feature tables from that file."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from matchlytics.operators.form import latest_form, team_match_log
from matchlytics.operators.matches import (
    FIRST_YEAR,
    is_usable,
    summary_metrics,
    filter_usable,
)
from matchlytics.operators.ranks import prepare_matches
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.schemas import RANKED_MATCHES, RESULTS
from matchlytics.session import max_group_rows
from matchlytics.sources.csv_files import CsvReadOptions, read_matches, write_csv
from matchlytics.sources.encodings import UTF_8
from matchlytics.sources.scratch import scratch_scope
from matchlytics.sources.store import Store

log = logging.getLogger(__name__)

PREPARED_MATCHES = "prepared_matches.csv"
UNUSABLE_RESULTS = "unusable_results"
UNREADABLE_RESULTS = "unreadable_results"
MATCHES = "matches"
TEAM_FEATURES = "team_features"
LATEST_FORM = "latest_form"
UNUSABLE_MATCHES = "unusable_matches"
UNREADABLE_MATCHES = "unreadable_matches"


@dataclass(frozen=True)
class PrepareReport:
    """Input, output and quarantined row counts, and the date range of the raw results."""

    raw_rows: int
    rows_set_aside: int
    rows_kept: int
    first_date: datetime.date | None
    last_date: datetime.date | None
    rows_unreadable: int = 0


@dataclass(frozen=True)
class FeatureReport:
    """Row counts of the match table and the team feature table."""

    matches: int
    team_rows: int


def read_with_quarantine(
    source: str,
    schema: StructType,
    store: Store,
    name: str,
    date_format: str | None = None,
    encoding: str = UTF_8,
) -> tuple[DataFrame, int]:
    """Read matches from ``source``, quarantining malformed CSV rows in the table ``name``.

    Returns the matches and the number of quarantined rows.
    """
    malformed_counts = []

    def quarantine(malformed_rows: DataFrame) -> None:
        malformed_counts.append(store.replace(name, malformed_rows).count())

    read_options = CsvReadOptions(date_format, quarantine, encoding=encoding)
    matches = read_matches(store.spark, source, schema, read_options)
    if any(malformed_counts):
        log.warning(
            "%d unreadable rows of %s are in %s",
            sum(malformed_counts),
            source,
            store.path(name),
        )
    return matches, sum(malformed_counts)


def prepare_match_file(
    source: str,
    store: Store,
    first_year: int = FIRST_YEAR,
    date_format: str | None = None,
    encoding: str = UTF_8,
) -> PrepareReport:
    """Rate and rank the results at ``source`` and overwrite the store's prepared match CSV.

    Report metrics are observed while writing the unusable rows. That job has no shuffle, so Spark
    counts each task once, even if it is retried.
    """
    with scratch_scope(store.spark):
        results, n_malformed = read_with_quarantine(
            source, RESULTS, store, UNREADABLE_RESULTS, date_format, encoding
        )
        observation = Observation()
        observed_results = results.observe(observation, *summary_metrics(first_year))
        store.replace(UNUSABLE_RESULTS, observed_results.filter(~is_usable()))
        n_rows, n_usable, n_output, first_date, last_date = observation.get.values()
        write_csv(
            prepare_matches(results, first_year, n_usable), store.path(PREPARED_MATCHES)
        )
    report = PrepareReport(
        n_rows, n_rows - n_usable, n_output, first_date, last_date, n_malformed
    )
    log.info("Prepared the match file: %s", report)
    return report


def build_feature_tables(
    source: str, store: Store, date_format: str | None = None, encoding: str = UTF_8
) -> FeatureReport:
    """Rebuild the store's match, team feature and latest form tables from ranked matches."""
    with scratch_scope(store.spark):
        ranked_matches, _ = read_with_quarantine(
            source, RANKED_MATCHES, store, UNREADABLE_MATCHES, date_format, encoding
        )
        # Parquet metadata makes this count cheap. Skip per-team counts if the log fits in one task.
        n_rows = 2 * ranked_matches.count()
        max_team_rows = n_rows if n_rows <= max_group_rows(store.spark) else None

        def write_team_tables() -> int:
            team_log = store.replace(
                TEAM_FEATURES, team_match_log(ranked_matches, max_team_rows)
            )
            store.replace(LATEST_FORM, latest_form(team_log))
            return team_log.count()

        n_matches, n_team_rows, _ = run_concurrently(
            store.spark,
            lambda: store.replace(MATCHES, filter_usable(ranked_matches)).count(),
            write_team_tables,
            lambda: store.replace(
                UNUSABLE_MATCHES, ranked_matches.filter(~is_usable())
            ),
        )
    report = FeatureReport(n_matches, n_team_rows)
    log.info("Built the feature tables: %s", report)
    return report
