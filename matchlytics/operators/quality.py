"""Data quality checks for match records that would distort ratings or form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.matches import team_perspectives, filter_usable
from matchlytics.scaling.joins import lookup
from matchlytics.schemas import POOL, SCORES, SIDES, TEAM


def audit_match_history(results: DataFrame) -> DataFrame:
    """Return one row per match record and ``issue``, omitting records that pass every check."""
    home, away = map(F.col, SIDES)
    home_score, away_score = map(F.col, SCORES)
    checks = {
        "missing_date": F.isnull("match_date"),
        "missing_team": home.isNull() | away.isNull(),
        "unplayed": home_score.isNull() & away_score.isNull(),
        "half_score": home_score.isNull() != away_score.isNull(),
        "negative_score": (home_score < 0) | (away_score < 0),
        "self_match": home == away,
    }
    issue = F.explode(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    row_issues = (
        results.filter(F.greatest(*checks.values()))
        .select("match_id", issue.alias("issue"), *POOL)
        .filter(F.isnotnull("issue"))
    )
    return row_issues.unionByName(_find_double_bookings(results))


def _find_double_bookings(results: DataFrame) -> DataFrame:
    team_day = [*TEAM, "match_date"]
    teams = F.array("home_team", F.nullif(F.col("away_team"), F.col("home_team")))
    bookings = (
        results.withColumn("team", F.explode(teams))
        .select("match_id", *team_day)
        .dropna()
    )
    conflicts = (
        bookings.groupBy(*team_day).count().filter(F.col("count") > 1).drop("count")
    )
    flagged = lookup(bookings, conflicts, team_day, "semi")
    return flagged.select(
        "match_id", F.lit("double_booked").alias("issue"), *POOL
    ).distinct()


def find_duplicate_matches(results: DataFrame) -> DataFrame:
    """Find duplicate records of a match and compare each to the one with the lowest ``match_id``.

    Records are duplicates if they share pool, date and both teams, in either home/away order.
    """
    match_key = [*TEAM, "opponent", "match_date"]
    compare_columns = ["is_home", "goals_for", "goals_against"]
    records = team_perspectives(filter_usable(results)).filter(
        F.col("team") < F.col("opponent")
    )
    duplicate_groups = (
        records.groupBy(*match_key)
        .agg(
            F.min("match_id").alias("kept_match_id"),
            F.count("*").alias("n_entries"),
            *(
                F.min_by(name, "match_id").alias(f"kept_{name}")
                for name in compare_columns
            ),
        )
        .filter(F.col("n_entries") > 1)
    )
    sides_swapped, goals_for_differ, goals_against_differ = (
        ~F.col(name).eqNullSafe(F.col(f"kept_{name}")) for name in compare_columns
    )
    return (
        lookup(records, duplicate_groups, match_key, "inner")
        .filter(F.col("match_id") != F.col("kept_match_id"))
        .select(
            "match_id",
            "kept_match_id",
            "n_entries",
            sides_swapped.alias("sides_swapped"),
            (goals_for_differ | goals_against_differ).alias("scores_differ"),
        )
    )
