"""Query plans for ingesting, validating, summarising and updating match history."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs import clean, forecast, ingest, maintain, reconcile
from matchlytics.operators import matches, names, quality, records
from matchlytics.operators.updates import active_results
from matchlytics.plans.inputs import raw_matches
from matchlytics.schemas import POOL, SIDES
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table

# Format of non-ISO dates in uploaded files.
UPLOAD_DATE_FORMAT = "dd/MM/yyyy"


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded CSV files, returning one row per line with typed values or an error status."""
    uploads_df = load_table(spark, data_dir, "result_files")
    return ingest.ingest_uploads(uploads_df, Store.temporary(spark)).drop("text")


def reconcile_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and reconciled line counts of each uploaded file."""
    uploads_df = load_table(spark, data_dir, "result_files")
    file_status_df = reconcile.reconcile_uploads(uploads_df, Store.temporary(spark))
    return file_status_df.withColumnRenamed("file", "file_id")


def build_store_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forecasting store from uploaded CSV files and return one row per stored team."""
    store = Store.temporary(spark)
    ingest.build_store(
        load_table(spark, data_dir, "result_files"), store, UPLOAD_DATE_FORMAT
    )
    return forecast.team_directory(store)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match history's row counts and date range, per pool and overall."""
    return matches.dataset_summary(raw_matches(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams and pairings, per year and overall."""
    return records.approx_coverage_counts(raw_matches(spark, data_dir))


def audit_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that would distort ratings or form, with their data quality issues."""
    return quality.audit_match_history(raw_matches(spark, data_dir))


def repeated_match_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match records and flag conflicts between them."""
    return quality.find_duplicate_matches(raw_matches(spark, data_dir))


def unify_team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name, including variants and typos, to its canonical name."""
    return names.unify_team_spellings(raw_matches(spark, data_dir))


def merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and withdrawals to the stored history and return the active results."""
    store = Store.temporary(spark)
    maintain.load_history(raw_matches(spark, data_dir), store)
    maintain.merge_updates(load_table(spark, data_dir, "result_updates"), store)
    return active_results(maintain.history_table(store).read())


def publish_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish updated records with canonical names and either ratings or a rejection reason."""
    store = Store.temporary(spark)
    updates_df = load_table(spark, data_dir, "result_updates")
    clean.publish_clean_history(raw_matches(spark, data_dir), updates_df, store)
    return clean.read_published_entries(store).select(
        "match_id", *POOL, *SIDES, "status", "kept_match_id", "home_elo", "away_elo"
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of teams that have met."""
    return records.head_to_head_records(raw_matches(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings for each pool, tournament and year."""
    return records.season_standings(raw_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest and current streaks."""
    return records.team_streaks(raw_matches(spark, data_dir))


def home_advantage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome shares by pool, year and venue type, with all subtotals."""
    return records.home_advantage_totals(raw_matches(spark, data_dir))
