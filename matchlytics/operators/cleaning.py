"""Normalize, validate and deduplicate match results before rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.names import apply_spellings, unify_team_spellings
from matchlytics.scaling.joins import lookup, salted_lookup
from matchlytics.schemas import POOL, SIDES, TEAM
from matchlytics.sources.scratch import materialize

KEPT = "kept"
STATUSES = ["incomplete", "self_match", "no_result", "negative_score", "repeat", KEPT]

_FIXTURE_KEY = [*POOL, "match_date", "first_team", "second_team"]
_REJECT_REASON_SQL = """
    CASE WHEN match_date IS NULL OR home_team IS NULL OR away_team IS NULL THEN 'incomplete'
         WHEN home_team = away_team THEN 'self_match'
         WHEN home_score IS NULL OR away_score IS NULL THEN 'no_result'
         WHEN home_score < 0 OR away_score < 0 THEN 'negative_score' END"""


def with_unified_names(results: DataFrame) -> DataFrame:
    """Map team name variants and typos to the most frequent spelling, breaking ties by name.

    ``results`` is scanned several times, so it should be materialized.
    """
    spellings = materialize(unify_team_spellings(results))
    group_keys = [*POOL, "canonical_team"]
    most_used = F.min_by("team", F.struct(-F.col("appearances"), "team")).alias(
        "most_used"
    )
    resolved = lookup(
        spellings, spellings.groupBy(*group_keys).agg(most_used), group_keys
    )
    renames = resolved.filter("team <> most_used").selectExpr(
        *TEAM, "most_used AS canonical_team"
    )
    return apply_spellings(results, materialize(renames))


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status`` (the first of ``STATUSES`` that applies) and ``kept_match_id``.

    Valid rows are duplicates if they share pool, date and both teams in either order, regardless
    of score. The lowest id is kept, and the others are marked ``repeat``. Invalid rows have a null
    ``kept_match_id``. ``results`` should be materialized.
    """
    validated = results.withColumn("status", F.expr(_REJECT_REASON_SQL))
    sorted_teams = {"first_team": F.least(*SIDES), "second_team": F.greatest(*SIDES)}
    valid = validated.filter("status IS NULL").withColumns(sorted_teams)
    duplicate_keys = materialize(
        valid.groupBy(*_FIXTURE_KEY)
        .agg(F.min("match_id").alias("first_id"), F.count("*").alias("n_entries"))
        .filter("n_entries > 1")
    )
    flagged = salted_lookup(
        valid,
        duplicate_keys,
        _FIXTURE_KEY,
        uses="n_entries",
        scatter=["match_id"],
        at_most=duplicate_keys.count(),
        how="left",
    ).select(
        *results.columns,
        F.expr(f"if(first_id < match_id, 'repeat', '{KEPT}') AS status"),
        F.coalesce("first_id", "match_id").alias("kept_match_id"),
    )
    return flagged.unionByName(
        validated.filter("status IS NOT NULL"), allowMissingColumns=True
    )
