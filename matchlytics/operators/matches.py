"""Filtering, sorting and reshaping match rows."""

import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchlytics.functions.results import match_year
from matchlytics.scaling.groups import get_max_group_size
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import MATCH_ORDER, POOL, RANKED_MATCHES, SCORES, TEAM

# Matches before this year affect the ratings but are not used for training.
FIRST_YEAR = 2002

# The ``is_home`` flag of each side.
IS_HOME = {"home": 1, "away": 0}

# Maps each home/away column pair to its names from one team's perspective.
_PERSPECTIVE_COLUMNS = {
    ("home_team", "away_team"): ("team", "opponent"),
    ("home_score", "away_score"): ("goals_for", "goals_against"),
    ("home_goals", "away_goals"): ("goals_for", "goals_against"),
    ("home_rank", "away_rank"): ("team_rank", "opponent_rank"),
    ("home_elo", "away_elo"): ("team_elo", "opponent_elo"),
}


def is_usable() -> Column:
    """Return whether a match has a date and both teams, as ratings and form require."""
    return F.expr(
        "match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"
    )


def has_scores() -> Column:
    """Return whether both scores of a result are non-null."""
    return F.expr("home_score IS NOT NULL AND away_score IS NOT NULL")


def is_since(year: int) -> Column:
    """Return whether a match is in or after a year, comparing dates to allow predicate pushdown."""
    return F.col("match_date") >= F.lit(datetime.date(year, 1, 1))


def filter_usable(matches: DataFrame) -> DataFrame:
    """Keep the matches with a date and both teams."""
    return matches.filter(is_usable())


def contested(results: DataFrame) -> DataFrame:
    """Keep the usable results with both scores and two different teams."""
    return filter_usable(results).filter(has_scores()).filter("home_team <> away_team")


def filter_since_year(matches: DataFrame, min_year: int = FIRST_YEAR) -> DataFrame:
    """Keep the matches in or after a calendar year."""
    return matches.filter(is_since(min_year))


def sort_chronologically(matches: DataFrame) -> DataFrame:
    """Sort matches by date, and by entry order within a day."""
    return matches.orderBy(*MATCH_ORDER)


def conform_matches(ranked_results: DataFrame) -> DataFrame:
    """Conform ranked results to the schema that the feature and model jobs read."""
    renames = dict(zip(SCORES, ("home_goals", "away_goals")))
    return ranked_results.withColumnsRenamed(renames).select(*RANKED_MATCHES.names)


def max_pool_size(matches: DataFrame) -> int:
    """Return the row count of the largest pool, an upper bound for every group within a pool."""
    return get_max_group_size(matches, POOL)


def max_group_sizes(matches: DataFrame) -> Row:
    """Return the row counts of the largest ``pool`` and the largest ``pool_year``, in one scan."""
    year_counts = matches.groupBy(*POOL, match_year()).count()
    pool_counts = year_counts.groupBy(*POOL).agg(
        F.expr("sum(count) AS total"), F.expr("max(count) AS peak")
    )
    return pool_counts.selectExpr(
        "ifnull(max(total), 0) pool", "ifnull(max(peak), 0) pool_year"
    ).first()


def team_perspectives(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per side, flagged by ``is_home`` (1 or 0), in one scan.

    Teams, goals, ranks and ratings are renamed to that side's view; other columns pass through.
    """
    passthrough_cols, side_exprs = matches.columns, []
    for (home, away), (team_col, opponent_col) in _PERSPECTIVE_COLUMNS.items():
        if home in passthrough_cols:
            passthrough_cols = [
                name for name in passthrough_cols if name not in (home, away)
            ]
            side_exprs.append(f"if(is_home = 1, {home}, {away}) AS {team_col}")
            side_exprs.append(f"if(is_home = 1, {away}, {home}) AS {opponent_col}")
    sides = matches.selectExpr("*", "explode(array(1, 0)) AS is_home")
    return sides.selectExpr(
        *(f"`{name}`" for name in passthrough_cols), "is_home", *side_exprs
    )


def side_value(col_name: str, side: str) -> Column:
    """Return an aggregate that selects the ``home`` or ``away`` value from a match's two rows."""
    return F.expr(f"max(if(is_home = {IS_HOME[side]}, {col_name}, NULL))")


def team_appearances(matches: DataFrame) -> DataFrame:
    """Count each team's ``appearances`` in usable matches, home and away combined."""
    sides = team_perspectives(filter_usable(matches))
    return sides.groupBy(*TEAM).agg(F.count("*").alias("appearances"))


def team_list(matches: DataFrame) -> DataFrame:
    """List each pool's teams, numbered by name in ``list_no``."""
    teams = team_appearances(matches).select(*TEAM)
    return with_row_numbers(
        teams, POOL, {"list_no": ["team"]}, at_most=2 * max_pool_size(matches)
    )


def summary_metrics(min_year: int = FIRST_YEAR) -> list[Column]:
    """Return aggregates for row counts (all, usable, usable since ``min_year``) and date range."""
    return [
        F.count("*").alias("n_rows"),
        F.count(F.when(is_usable(), 1)).alias("n_usable"),
        F.count(F.when(is_usable() & is_since(min_year), 1)).alias(
            f"n_since_{min_year}"
        ),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    ]


def dataset_summary(matches: DataFrame, min_year: int = FIRST_YEAR) -> DataFrame:
    """Compute row counts and date range per pool, plus a grand total row with a null pool."""
    pool_metrics = matches.groupBy(*POOL).agg(*summary_metrics(min_year))
    count_cols = [name for name in pool_metrics.columns if name.startswith("n_")]
    # A rollup of empty input has no grand total, so add a zero row that only feeds that total.
    zeros = (F.lit(0).alias(name) for name in count_cols)
    zero_row = matches.sparkSession.range(1, numPartitions=1).select(*zeros)
    return (
        pool_metrics.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*POOL)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.grouping_id().alias("is_total"),
        )
        .filter("is_total = 1 OR n_rows > 0")
        .drop("is_total")
    )
