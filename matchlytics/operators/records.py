"""Team records, standings and summary statistics derived from match results alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.results import by_result, goal_diff, match_points, match_year
from matchlytics.operators.form import timeline_order
from matchlytics.operators.matches import (
    contested,
    max_group_sizes,
    team_perspectives,
    filter_usable,
)
from matchlytics.scaling.windows import ranks, with_running_sums
from matchlytics.schemas import MATCH_ORDER, POOL, SCORES, SIDES, TEAM

_GOALS = ("goals_for", "goals_against")

# Streak types, encoded as integers because Spark can hash-aggregate numbers but not strings.
_WIN, _DRAW, _LOSS, _UNBEATEN = range(4)

# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def _outcome_counts(
    scored: str, conceded: str, aliases: tuple[str, str, str]
) -> list[Column]:
    """Build aggregate expressions that count the first side's wins, draws and losses."""
    sign = F.signum(goal_diff(scored, conceded))
    return [
        F.count_if(sign == value).alias(name)
        for value, name in zip((1, 0, -1), aliases)
    ]


def head_to_head_records(results: DataFrame) -> DataFrame:
    """Compute the all-time record of each pair that has played; ``team_a`` sorts first by name."""
    matchups = (
        team_perspectives(contested(results))
        .filter(F.col("team") < F.col("opponent"))
        .withColumnsRenamed({"team": "team_a", "opponent": "team_b"})
    )
    records = matchups.groupBy(*POOL, "team_a", "team_b").agg(
        F.count("*").alias("n_matches"),
        *_outcome_counts(*_GOALS, ("wins_a", "draws", "wins_b")),
        F.sum("goals_for").alias("goals_a"),
        F.sum("goals_against").alias("goals_b"),
        F.max(F.struct(*MATCH_ORDER, *_GOALS)).alias("last"),
    )
    winner = by_result(
        "last.goals_for", "last.goals_against", F.col("team_a"), None, F.col("team_b")
    )
    last_match_columns = {"last_date": F.col("last.match_date"), "last_winner": winner}
    return records.withColumns(last_match_columns).drop("last")


def points_tables(results: DataFrame) -> DataFrame:
    """Aggregate each team's record and points by tournament and year."""
    return (
        team_perspectives(contested(results).filter(F.isnotnull("tournament")))
        .groupBy(*POOL, "tournament", match_year(), "team")
        .agg(
            F.count("*").alias("played"),
            *_outcome_counts(*_GOALS, ("wins", "draws", "losses")),
            *(F.sum(name).alias(name) for name in _GOALS),
            F.sum(match_points(*_GOALS)).alias("points"),
        )
    )


def standings_sort_keys() -> list[Column]:
    """Return the keys to sort standings by, descending: points, goal difference, goals scored."""
    return [F.col("points"), goal_diff(*_GOALS), F.col("goals_for")]


def season_standings(results: DataFrame) -> DataFrame:
    """Return ``points_tables`` with each team's ``place``, ranked by ``standings_sort_keys``."""
    season_key = [*POOL, "tournament", "match_year"]
    at_most = 2 * max_group_sizes(results).pool_year
    return ranks(
        points_tables(results), season_key, standings_sort_keys(), "place", at_most
    )


def team_streaks(results: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    outcomes = team_perspectives(contested(results)).select(
        *TEAM,
        *MATCH_ORDER,
        "is_home",
        by_result(*_GOALS, _WIN, _DRAW, _LOSS).alias("outcome"),
    )
    outcome_codes = {"wins": _WIN, "draws": _DRAW, "losses": _LOSS}
    indicators = {
        name: F.expr(f"int(outcome = {kind})") for name, kind in outcome_codes.items()
    }
    running_counts = with_running_sums(outcomes, TEAM, timeline_order(), indicators)

    # Gaps and islands: a match extends its outcome's streak and, unless lost, an unbeaten streak.
    # The running count of streak-breaking matches is constant within a streak, so it is the key.
    streaks = (
        running_counts.selectExpr("*", "wins + draws + losses AS match_no")
        .selectExpr(
            "*",
            f"""stack(2, outcome, match_no - array(wins, draws, losses)[outcome],
                      {_UNBEATEN}, losses) AS (kind, breaks)""",
        )
        .filter(f"kind = outcome OR outcome <> {_LOSS}")
        .groupBy(*TEAM, "kind", "breaks")
        .agg(F.count("*").alias("length"), F.max("match_no").alias("ended"))
    )
    longest = {
        "longest_wins": _WIN,
        "longest_unbeaten": _UNBEATEN,
        "longest_losses": _LOSS,
    }
    streak_end_sql = f"if(kind = {_UNBEATEN}, NULL, ended)"
    return streaks.groupBy(*TEAM).agg(
        *(
            F.expr(f"max(if(kind = {kind}, length, 0)) AS {name}")
            for name, kind in longest.items()
        ),
        F.expr(
            f"array('W', 'D', 'L')[max_by(kind, {streak_end_sql})] AS current_outcome"
        ),
        F.expr(f"max_by(length, {streak_end_sql}) AS current_length"),
    )


def home_advantage_totals(results: DataFrame) -> DataFrame:
    """Compute outcome shares and mean margin by pool, year and venue type; nulls mark totals."""
    venue = (
        F.when(F.col("neutral"), "neutral")
        .when(~F.col("neutral"), "home")
        .otherwise("unknown")
    )
    outcomes = ("home_win", "draw", "away_win")
    # Pre-aggregate the matches, because the cube expands each input row into eight.
    totals = (
        contested(results)
        .groupBy(*POOL, match_year(), venue.alias("venue"))
        .agg(
            F.count("*").alias("n"),
            *_outcome_counts(*SCORES, outcomes),
            F.sum(goal_diff(*SCORES)).alias("margin"),
        )
    )
    return totals.cube(*POOL, "match_year", "venue").agg(
        F.sum("n").alias("n_matches"),
        *((F.sum(name) / F.sum("n")).alias(f"{name}_share") for name in outcomes),
        (F.sum("margin") / F.sum("n")).alias("mean_goal_margin"),
    )


def approx_coverage_counts(results: DataFrame) -> DataFrame:
    """Estimate distinct team and pairing counts per year; a null year marks the grand total."""
    home, away = map(F.col, SIDES)
    pair_hash = F.when(
        home != away, F.xxhash64(*POOL, F.least(home, away), F.greatest(home, away))
    )

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(value, _SKETCH_BITS)

    yearly_sketches = (
        filter_usable(results)
        .groupBy(match_year())
        .agg(
            F.count("*").alias("n"),
            F.hll_union(
                *(build_sketch(F.xxhash64(*POOL, side)) for side in SIDES)
            ).alias("teams"),
            build_sketch(pair_hash).alias("pairings"),
        )
    )
    return yearly_sketches.rollup("match_year").agg(
        F.sum("n").alias("n_matches"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("n_teams"),
        F.hll_sketch_estimate(F.hll_union_agg("pairings")).alias("n_pairings"),
    )
