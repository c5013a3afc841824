"""Live tables built from the results stream: latest versions, Elo ratings, form and lateness.

These streams use no watermark, because results must be processed even if they are decades late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlytics.operators.elo import elo_ratings, final_ratings
from matchlytics.operators.form import (
    RECENT_COLUMNS,
    latest_form_columns,
    recent_results,
    team_results,
)
from matchlytics.schemas import POOL, RESULT_UPDATES, SIDES, TEAM
from matchlytics.sources.store import Store
from matchlytics.sources.versioned import VersionedTable
from matchlytics.streaming.feeds import start_foreach_batch, union_with_stored_rows

# A result is late if it arrives more than this many days after its match.
LATE_AFTER_DAYS = 7


def newest_results_table(store: Store) -> VersionedTable:
    """Return the table of each match's latest update and ``n_versions``.

    Withdrawn matches are retained and flagged.
    """
    return store.live("newest_results", "match_id")


def rated_matches_table(store: Store) -> VersionedTable:
    """Return the table of streamed matches with their pre-match live ratings."""
    return store.live("live_rated_matches")


def live_ratings_table(store: Store) -> VersionedTable:
    """Return the table of each team's rating after the results streamed so far."""
    return store.live("live_ratings", *TEAM)


def live_form_table(store: Store) -> VersionedTable:
    """Return the table of each team's latest form, row count and underlying ``recent`` rows."""
    return store.live("live_form", *TEAM)


def lateness_table(store: Store) -> VersionedTable:
    """Return the table of received and late result counts per pool and week."""
    return store.live("weekly_lateness", *POOL, "week_start")


def stream_result_upserts(
    updates: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert into ``newest_results_table``, tolerating out-of-order and duplicate updates."""
    table = newest_results_table(store)
    version_columns = ["sent_at", "update_id"]
    payload_columns = [
        name
        for name in RESULT_UPDATES.names
        if name not in ("match_id", *version_columns)
    ]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = (
            union_with_stored_rows(
                batch.withColumn("n_versions", F.lit(1)), table, batch_id
            )
            .groupBy("match_id")
            .agg(
                F.sum("n_versions").alias("n_versions"),
                F.max(F.struct(*version_columns, *payload_columns)).alias("newest"),
            )
        )
        table.write(merged.select("match_id", "n_versions", "newest.*"), batch_id)

    deduplicated = updates.dropDuplicates(["update_id"])
    return start_foreach_batch(
        deduplicated, store, "result_upserts", upsert, every, stateful=True
    )


def stream_elo_ratings(
    results: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Compute Elo ratings in arrival order and append the matches to ``rated_matches_table``.

    Ratings are stored in a table keyed by team rather than in one state value per pool, so a
    batch reads and writes only the teams that play in it.
    """
    matches = rated_matches_table(store)
    ratings = live_ratings_table(store)

    def update_ratings(batch: DataFrame, batch_id: int) -> None:
        rated = elo_ratings(
            batch,
            keep=["match_id", *POOL, *SIDES],
            order=["received_at", "match_id"],
            opening=ratings.read_before(batch_id),
        )
        matches.write(rated, batch_id)
        updated_ratings = final_ratings(matches.changes(batch_id - 1, batch_id))
        ratings.write(updated_ratings.select(*TEAM, "rating"), batch_id)

    return start_foreach_batch(results, store, "elo_ratings", update_ratings, every)


def stream_team_form(
    matches: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``live_form_table``, ordering late arrivals by match date.

    A row that has dropped out of a team's last six can never re-enter, so the state per team
    is just those six rows and a count.
    """
    table = live_form_table(store)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = team_results(batch).select(*TEAM, *RECENT_COLUMNS)
        counts = rows.groupBy(*TEAM).agg(F.count("*").alias("n_rows"))
        previous_form = table.read_before(batch_id)
        if previous_form is not None:
            affected_teams = previous_form.join(counts, TEAM, "semi")
            rows = rows.unionByName(affected_teams.select(*TEAM, F.inline("recent")))
            counts = counts.unionByName(affected_teams.select(*counts.columns))
            counts = counts.groupBy(*TEAM).agg(F.sum("n_rows").alias("n_rows"))
        recent = F.collect_list(F.struct(*RECENT_COLUMNS)).alias("recent")
        form = recent_results(rows).groupBy(*TEAM).agg(*latest_form_columns(), recent)
        table.write(counts.join(form, TEAM), batch_id)

    return start_foreach_batch(matches, store, "team_form", upsert, every)


def stream_late_results(
    results: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``lateness_table``.

    ``earliest_late_date`` is the date from which ratings must be recomputed.
    """
    received_date = F.col("received_at").cast("date")
    is_late = F.datediff(received_date, "match_date") > LATE_AFTER_DAYS
    weekly_stats = results.groupBy(
        *POOL, F.trunc(received_date, "week").alias("week_start")
    ).agg(
        F.count("*").alias("n_received"),
        F.count_if(is_late).alias("n_late"),
        F.min(F.when(is_late, F.col("match_date"))).alias("earliest_late_date"),
    )
    upsert = lateness_table(store).write
    return start_foreach_batch(
        weekly_stats, store, "late_results", upsert, every, stateful=True
    )
