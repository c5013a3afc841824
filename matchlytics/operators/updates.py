"""Change data capture (CDC) for match results: inserts, corrections and withdrawals.

The history table tracks each row's update version and retains deleted matches as ``withdrawn``
tombstones, so a duplicate or stale update can never overwrite a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.joins import lookup, filter_by_keys
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.schemas import RESULTS

_VERSION_COLUMNS = ["sent_at", "update_id"]
_HISTORY_COLUMNS = [*RESULTS.names, *_VERSION_COLUMNS, "withdrawn", "origin"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each match by ``sent_at``, breaking ties by ``update_id``."""
    return top_n_per_group(
        updates, ["match_id"], [F.desc(name) for name in _VERSION_COLUMNS]
    )


def apply_updates(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each match's latest update into the results, or delete the match if withdrawn."""
    unchanged = lookup(
        results, updates.select("match_id").distinct(), ["match_id"], "anti"
    )
    upserts = latest_updates(updates).filter(~F.col("withdrawn"))
    return unchanged.select(*RESULTS.names).union(upserts.select(*RESULTS.names))


def as_history(results: DataFrame) -> DataFrame:
    """Convert results to initial history rows with no update version."""
    return results.select(
        *RESULTS.names,
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit(False).alias("withdrawn"),
        F.lit("kept").alias("origin"),
    )


def active_results(history: DataFrame) -> DataFrame:
    """Return non-withdrawn matches with their ``origin``: ``kept``, ``replaced`` or ``added``."""
    return history.filter(~F.col("withdrawn")).select(*RESULTS.names, "origin")


def history_changes(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: each match's latest update, if newer than any stored version."""
    affected = filter_by_keys(history, updates, ["match_id"])
    stored = affected.select(
        "match_id", F.struct(*_VERSION_COLUMNS, "origin").alias("stored")
    )
    is_newer = F.isnull("stored.update_id") | (
        F.struct(*_VERSION_COLUMNS)
        > F.struct(*(f"stored.{name}" for name in _VERSION_COLUMNS))
    )
    origin = F.when(F.col("stored.origin") != "added", "replaced").otherwise("added")
    upserts = latest_updates(updates).join(stored, "match_id", "left").filter(is_newer)
    return upserts.withColumn("origin", origin).select(*_HISTORY_COLUMNS)


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` rows; removed rows keep their old values."""
    values = F.struct(*(name for name in after.columns if name not in key))
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.select(*key, values.alias("old"))
        .join(after.select(*key, values.alias("new")), list(key), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *key, change_kind.alias("change_kind"), F.coalesce(new, old).alias("shown")
        )
        .select(*key, "change_kind", "shown.*")
    )
