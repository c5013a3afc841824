"""Incrementally update the stored history, ratings and form tables.

The ratings and form tables are versioned by the history version they were computed from. A refresh
recomputes only the rows affected by later history versions, so it is idempotent and can safely be
deferred or interrupted at any point.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.elo import current_ratings
from matchlytics.operators.form import FORM_COLUMNS, LOG_KEY, team_results, with_form
from matchlytics.operators.matches import team_perspectives, filter_usable
from matchlytics.operators.rating_history import rating_intervals
from matchlytics.operators.updates import (
    as_history,
    diff_snapshots,
    history_changes,
    active_results,
)
from matchlytics.schemas import POOL, TEAM
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.versioned import REMOVED, VersionedTable

RATING_INTERVALS = "rating_intervals"


def history_table(store: Store) -> VersionedTable:
    """Return the table holding the latest version of each result, including withdrawn results."""
    return store.versioned("history", "match_id")


def ratings_table(store: Store) -> VersionedTable:
    """Return the table of each team's final rating over the stored history."""
    return store.versioned("ratings", *TEAM)


def form_table(store: Store) -> VersionedTable:
    """Return the table of both teams' pre-match form for each match in the stored history."""
    return store.versioned("form", *LOG_KEY)


def snapshot_table(store: Store) -> VersionedTable:
    """Return the table of team rating snapshots, with one version per batch of results."""
    return store.versioned("rating_snapshots", *TEAM)


def load_history(results: DataFrame, store: Store) -> None:
    """Write the results as the initial version of the history, unless it already exists."""
    history_table(store).write(as_history(results), version=0)


def merge_updates(updates: DataFrame, store: Store) -> None:
    """Merge new, corrected and withdrawn results into the history, writing only changed rows."""
    history = history_table(store)
    history.write(history_changes(history.read(), updates))


def refresh_ratings(store: Store) -> DataFrame | None:
    """Recompute ratings for the pools affected by updates, and return the changed ratings.

    Returns None on the initial build or if the table was already up to date.
    """

    def compute_ratings(results: DataFrame, pools: DataFrame | None) -> DataFrame:
        affected = results if pools is None else results.join(pools, POOL, "semi")
        return current_ratings(affected).select(*TEAM, "rating")

    return _refresh_incrementally(store, ratings_table(store), POOL, compute_ratings)


def refresh_form(store: Store) -> DataFrame | None:
    """Like ``refresh_ratings``, but recompute form for the teams affected by updates."""

    def compute_form(results: DataFrame, teams: DataFrame | None) -> DataFrame:
        team_rows = team_results(results)
        affected = team_rows if teams is None else team_rows.join(teams, TEAM, "semi")
        return with_form(affected).select(*LOG_KEY, *TEAM, *FORM_COLUMNS)

    return _refresh_incrementally(store, form_table(store), TEAM, compute_form)


def _refresh_incrementally(
    store: Store,
    table: VersionedTable,
    group_cols: Sequence[str],
    compute: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame | None:
    """Update ``table`` to the latest history version by recomputing only the affected groups."""
    history = history_table(store)
    table_version = table.latest()
    history_version = history.latest()
    results = active_results(history.read(history_version))
    if table_version is None:
        table.write(compute(results, None), history_version)
    if table_version in (None, history_version):
        return None

    new_rows = history.changes(table_version, history_version)
    old_rows = history.read(table_version).join(new_rows, "match_id", "semi")
    changed_results = active_results(new_rows).union(active_results(old_rows))
    affected_keys = materialize(
        team_perspectives(filter_usable(changed_results)).select(*group_cols).distinct()
    )

    existing_rows = table.read().join(affected_keys, list(group_cols), "semi")
    changes = materialize(
        diff_snapshots(existing_rows, compute(results, affected_keys), table.key)
    )
    is_removed = F.col("change_kind") == "removed"
    table.write(
        changes.withColumn(REMOVED, is_removed).drop("change_kind"), history_version
    )
    return changes


def rate_delivery(results: DataFrame, store: Store, batch_id: int) -> None:
    """Apply a batch of results to the saved ratings, skipping an already committed ``batch_id``.

    The new version contains the teams that played, each with its ``n_matches`` in this batch.
    """
    snapshots = snapshot_table(store)
    if snapshots.has(batch_id):
        return
    ratings = current_ratings(results, opening=snapshots.read_before(batch_id))
    snapshots.write(ratings.select(*TEAM, "rating", "n_matches"), batch_id)


def store_rating_intervals(results: DataFrame, store: Store) -> DataFrame:
    """Overwrite the table of team ratings and their validity intervals."""
    return store.replace(RATING_INTERVALS, rating_intervals(results))
