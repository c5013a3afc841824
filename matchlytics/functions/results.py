"""Column expressions for match results. A null score counts as neither a win nor a draw."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.schemas import AWAY_WIN, DRAW, HOME_WIN


def as_column(value: Column | str) -> Column:
    """Return a Column given a Column or a column name, as Spark's built-in functions allow."""
    return F.col(value) if isinstance(value, str) else value


def by_result(
    goals_for: Column | str, goals_against: Column | str, win_value, draw_value, default
) -> Column:
    """Return ``win_value`` for a win, ``draw_value`` for a draw, otherwise ``default``."""
    goals_for = as_column(goals_for)
    goals_against = as_column(goals_against)
    return (
        F.when(goals_for > goals_against, win_value)
        .when(goals_for == goals_against, draw_value)
        .otherwise(default)
    )


def actual_score(goals_for: Column | str, goals_against: Column | str) -> Column:
    """Return the actual Elo score: 1 for a win, 0.5 for a draw, otherwise 0."""
    return by_result(goals_for, goals_against, 1.0, 0.5, 0.0)


def match_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """Return league points: 3 for a win, 1 for a draw, otherwise 0."""
    return by_result(goals_for, goals_against, 3, 1, 0)


def outcome_label(home_goals: Column | str, away_goals: Column | str) -> Column:
    """Return the target label: 2 for a home win, 1 for a draw, otherwise 0."""
    return by_result(home_goals, away_goals, HOME_WIN, DRAW, AWAY_WIN)


def goal_diff(goals_for: Column | str, goals_against: Column | str) -> Column:
    """Return goals for minus goals against, as a long to avoid overflow on extreme scores."""
    return as_column(goals_for).cast("long") - as_column(goals_against)


def rank_gap(home_rank: Column | str, away_rank: Column | str) -> Column:
    """Return away rank minus home rank. Rank 1 is best, so a positive gap favours the home team."""
    return as_column(away_rank) - as_column(home_rank)


def match_year(date: Column | str = "match_date") -> Column:
    """Extract the calendar year from the match date, aliased as ``match_year``."""
    return F.year(date).alias("match_year")
