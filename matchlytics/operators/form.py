"""Each team's match log and its form going into every match."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.functions.results import goal_diff, match_points
from matchlytics.operators.matches import team_perspectives, filter_usable
from matchlytics.scaling.groups import apply_by_group_size
from matchlytics.scaling.windows import top_n_per_group, with_lookback
from matchlytics.schemas import TEAM

# Form is the mean over up to this many previous matches.
FORM_WINDOW_SIZE = 5

FORM_COLUMNS = ["form_pts_last5", "avg_goal_diff_last5"]
LOG_KEY = ["match_id", "is_home"]
RECENT_COLUMNS = [*LOG_KEY, "match_date", "points", "goal_diff", "team_rank"]
LOG_COLUMNS = [
    *LOG_KEY,
    "pool_id",
    "match_date",
    "team",
    "opponent",
    "goals_for",
    "goals_against",
    "team_rank",
    "opponent_rank",
    "tournament",
    "points",
    "goal_diff",
    *FORM_COLUMNS,
]


def timeline_order() -> list[Column]:
    """Return the sort order for a team's rows: by date, home before away, then by match id."""
    return [F.asc("match_date"), F.desc("is_home"), F.asc("match_id")]


def _newest_first() -> list[Column]:
    return [F.desc("match_date"), F.asc("is_home"), F.desc("match_id")]


def team_timeline(team_log: DataFrame) -> DataFrame:
    """Sort the log by team and then in timeline order."""
    return team_log.orderBy(*TEAM, *timeline_order())


def team_results(matches: DataFrame) -> DataFrame:
    """Return one row per side of every usable match, with ``points`` and ``goal_diff``."""
    goal_cols = ("goals_for", "goals_against")
    return team_perspectives(filter_usable(matches)).withColumns(
        {"points": match_points(*goal_cols), "goal_diff": goal_diff(*goal_cols)}
    )


def rolling_form(window: WindowSpec, n: int = FORM_WINDOW_SIZE) -> Column:
    """Average the points over up to ``n`` previous rows; null for a team's first row."""
    return F.avg("points").over(window.rowsBetween(-n, -1))


def rolling_goal_diff(window: WindowSpec, n: int = FORM_WINDOW_SIZE) -> Column:
    """Average the non-null goal differences in up to ``n`` previous rows; nulls count as rows."""
    return F.avg("goal_diff").over(window.rowsBetween(-n, -1))


def with_form(results: DataFrame, max_team_rows: int | None = None) -> DataFrame:
    """Add ``FORM_COLUMNS`` to ``team_results`` rows. A row's own result is never included.

    ``max_team_rows`` bounds the rows per team; if it fits one task, the per-team count is skipped.
    """

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        return dict(
            zip(FORM_COLUMNS, (rolling_form(window), rolling_goal_diff(window)))
        )

    return with_lookback(
        results,
        TEAM,
        timeline_order(),
        FORM_WINDOW_SIZE,
        build_form_columns,
        max_team_rows,
    )


def team_match_log(matches: DataFrame, max_team_rows: int | None = None) -> DataFrame:
    """Build the team feature table: two rows per ranked match, each with that side's form."""
    return with_form(team_results(matches), max_team_rows).select(*LOG_COLUMNS)


def recent_results(results: DataFrame) -> DataFrame:
    """Select the inputs to latest form: a team's last row (``recency`` 1) and the five before."""
    projected = results.select(*TEAM, *RECENT_COLUMNS)
    return top_n_per_group(
        projected, TEAM, _newest_first(), FORM_WINDOW_SIZE + 1, "recency"
    )


def latest_form_columns() -> list[Column]:
    """Return aggregates that compute a team's latest form from its ``recent_results``."""
    return [
        F.expr("max(match_date) AS last_match_date"),
        F.expr("avg(points) FILTER (WHERE recency > 1) AS form_pts_last5"),
        F.expr("avg(goal_diff) FILTER (WHERE recency > 1) AS avg_goal_diff_last5"),
        F.expr("max(team_rank) FILTER (WHERE recency = 1) AS team_rank"),
    ]


def latest_form(team_log: DataFrame) -> DataFrame:
    """Return each team's rank in its last match and its form going into it; nulls are not filled.

    Takes the team feature table, whose form is used as stored, or plain ``team_results``. At most
    six rows per team and input partition are shuffled.
    """
    if set(FORM_COLUMNS) <= set(team_log.columns):
        latest = top_n_per_group(team_log, TEAM, _newest_first())
        return latest.select(
            *TEAM,
            F.col("match_date").alias("last_match_date"),
            *FORM_COLUMNS,
            "team_rank"
        )
    return recent_results(team_log).groupBy(*TEAM).agg(*latest_form_columns())


def form_horizons(matches: DataFrame) -> DataFrame:
    """Compute form over the previous 3 and 10 matches and the past 365 days, plus rest days."""

    def process_small_groups(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*TEAM).orderBy(*timeline_order())
        return df.withColumns(
            {**_recent_form_columns(window), **_past_year_columns(F.lit(1))}
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        # Pre-aggregate by day, which bounds the window's rows however often a team plays.
        day_keys = [*TEAM, "match_date"]
        daily_totals = df.groupBy(*day_keys).agg(
            F.count("*").alias("n"), F.sum("points").alias("points")
        )
        past_year_form = daily_totals.withColumns(_past_year_columns(F.col("n"))).drop(
            "n", "points"
        )
        return with_lookback(df, TEAM, timeline_order(), 10, _recent_form_columns).join(
            past_year_form, day_keys
        )

    sides = team_results(matches).select(*LOG_KEY, *TEAM, "match_date", "points")
    return apply_by_group_size(
        sides, TEAM, process_small_groups, process_large_groups
    ).select(
        *LOG_KEY, "team", "form_last3", "form_last10", "n_365", "form_365", "rest_days"
    )


def _recent_form_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "form_last3": rolling_form(window, 3),
        "form_last10": rolling_form(window, 10),
        "rest_days": F.datediff("match_date", F.lag("match_date").over(window)),
    }


def _past_year_columns(match_count: Column) -> dict[str, Column]:
    """Compute 365-day stats from running totals, as Spark would re-sum a sliding frame per row."""
    date_window = Window.partitionBy(*TEAM).orderBy(F.unix_date("match_date"))

    def sum_past_year(column: Column | str) -> Column:
        until_yesterday, until_last_year = (
            F.zeroifnull(
                F.sum(column).over(
                    date_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (-1, -366)
        )
        return until_yesterday - until_last_year

    n_played = sum_past_year(match_count)
    return {
        "n_365": n_played,
        "form_365": F.try_divide(sum_past_year("points"), n_played),
    }
