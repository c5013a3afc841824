"""Forecast the standings of unfinished groups from their results so far and their fixture odds.

Expected points are exact. Finishing places depend on all fixtures at once, so each team's fixtures
are exploded into one row per *scenario* of its group (the ``ending`` column), summed and ranked.
A group with few deciding fixtures enumerates every scenario, weighted by its probability, which is
exact. A larger one uses a fixed number of Monte Carlo samples, with outcomes drawn from a hash of
fixture and scenario. Either way both sides of a fixture get the same outcome in any partition, so
no task needs a whole group, and only the top two totals of each block of teams are shuffled.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.results import match_points
from matchlytics.operators.matches import has_scores, is_since, team_perspectives
from matchlytics.operators.split import SEED
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import lookup
from matchlytics.scaling.windows import with_row_numbers, top_n_per_group
from matchlytics.schemas import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    POOL,
    PROBABILITIES,
    SCORES,
    SIDES,
)
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

GROUP = [*POOL, "tournament"]

# Sample count. By Hoeffding's bound, an estimate is off by 0.03 less than once in a trillion.
ENDINGS = 16_384
# Up to this many fixtures, there are fewer possible scenarios than samples.
EXACT_FIXTURES = 8

_BLOCK = ["group_no", "lane", "block"]


def group_stage_odds(
    results: DataFrame,
    odds: DataFrame,
    cutoff_date: datetime.date,
    *,
    block_teams: int = 32,
    lane_fixtures: int = 32,
) -> DataFrame:
    """Forecast the finish of each team in each group.

    Returns ``points``, ``n_open``, ``expected_points``, ``p_first`` and ``p_top_two``.

    A group is a pool's tournament in the year of ``cutoff_date`` that has an open fixture: one with
    neither score, on or after that day. ``odds`` has the outcome probabilities of each by
    ``match_id``, and outcomes are independent. Other matches count only with both scores; those
    without a tournament or two different teams never do, and duplicates are not removed. Teams tied
    on points draw lots. A place that a team cannot reach has a probability of exactly 0.

    A block is a hash bucket of about ``block_teams`` teams. A group's scenarios are split into one
    shard (``lane``) for every ``lane_fixtures`` open fixtures of its busiest team. Neither setting
    changes a result.
    """

    def compute() -> DataFrame:
        sides = team_perspectives(
            materialize(_group_matches(results, odds, cutoff_date))
        )
        standings = materialize(_standings(sides))
        finish_probs = _finish_probabilities(
            _contenders(standings), sides, block_teams, lane_fixtures
        )
        return standings.join(finish_probs, "entry", "left").select(
            *GROUP,
            "team",
            "points",
            "n_open",
            "expected_points",
            *(F.zeroifnull(name).alias(name) for name in ("p_first", "p_top_two")),
        )

    return materialize_and_cleanup(results.sparkSession, compute)


def _group_matches(
    results: DataFrame, odds: DataFrame, cutoff_date: datetime.date
) -> DataFrame:
    """Return the played and open matches of the unfinished groups; only open ones have odds."""
    season = (
        results.filter(is_since(cutoff_date.year) & ~is_since(cutoff_date.year + 1))
        .filter("tournament IS NOT NULL AND home_team <> away_team")
        .select("match_id", "match_date", *GROUP, *SIDES, *SCORES)
    )
    fixtures = season.filter(
        F.coalesce(*SCORES).isNull() & (F.col("match_date") >= cutoff_date)
    )
    played = lookup(
        season.filter(has_scores()), fixtures.select(*GROUP).distinct(), GROUP, "semi"
    )
    fixtures_with_odds = fixtures.join(
        odds.select("match_id", *PROBABILITIES), "match_id"
    )
    return fixtures_with_odds.unionByName(played, allowMissingColumns=True)


def _standings(sides: DataFrame) -> DataFrame:
    # Cast to decimal so that the sum does not depend on row order.
    expected_fixture_points = F.expr(
        "CAST(3 * if(is_home = 1, p_home, p_away) + p_draw AS DECIMAL(18, 16))"
    )
    points = F.sum(match_points("goals_for", "goals_against"))
    return (
        sides.groupBy(*GROUP, "team")
        .agg(
            points.alias("points"),
            F.count("p_draw").alias("n_open"),
            (
                points + F.zeroifnull(F.sum(expected_fixture_points).cast("double"))
            ).alias("expected_points"),
        )
        .withColumn("entry", F.monotonically_increasing_id())
    )


def _contenders(table: DataFrame) -> DataFrame:
    """Return the teams that can still reach the current points of their group's runner-up."""
    leaders = top_n_per_group(
        table.select(*GROUP, "points", "entry"), GROUP, [F.desc("points")], 2
    )
    thresholds = leaders.groupBy(*GROUP).agg(
        F.expr("min(points) AS bar"), F.expr("min(entry) group_no")
    )
    return materialize(
        lookup(table, thresholds, GROUP).filter("points + 3 * n_open >= bar")
    )


def _finish_probabilities(
    contenders: DataFrame, sides: DataFrame, block_teams: int, lane_fixtures: int
) -> DataFrame:
    """Compute each contender's probabilities of finishing first and in the top two."""
    open_sides = sides.filter("p_draw IS NOT NULL")
    contender_fixtures = materialize(
        contenders.join(open_sides, [*GROUP, "team"], "left")
    )
    deciding_fixtures = contender_fixtures.dropna(subset="match_id").select(
        "group_no", "match_id", *PROBABILITIES
    )
    deciding_fixtures = with_row_numbers(
        materialize(deciding_fixtures.distinct()),
        ["group_no"],
        {"number": ["match_id"]},
    )
    layouts = materialize(
        _scenario_layouts(contenders, deciding_fixtures, block_teams, lane_fixtures)
    )
    row_estimates = (
        F.expr(f"ifnull(sum({rows} * n_endings), 0)")
        for rows in ("n_teams", "2 * n_blocks")
    )
    n_totals, n_leaders = layouts.agg(*row_estimates).first()

    sharded = (
        contender_fixtures.join(layouts.drop("odds"), "group_no")
        .join(
            deciding_fixtures.select("group_no", "match_id", "number"),
            ["group_no", "match_id"],
            "left",
        )
        .withColumn("block", F.pmod(F.xxhash64("team"), "n_blocks"))
        .withColumn("lane", F.expr("explode(sequence(0, n_lanes - 1))"))
        .withColumn("digit", F.expr("if(is_exact, int(pow(3, number - 1)), NULL)"))
    )
    totals = (
        repartition_by_keys(sharded, _BLOCK, n_totals)
        .withColumn(
            "ending", F.expr("explode_outer(sequence(lane, n_endings - 1, n_lanes))")
        )
        .withColumn("result", _scenario_result())
        .groupBy(*_BLOCK, "ending", "entry")
        .agg((F.max("points") + F.sum(_points_won())).alias("total"))
    )
    block_rank = F.rank().over(
        Window.partitionBy("ending", *_BLOCK).orderBy(F.desc("total"))
    )
    leaders = totals.withColumn("place", block_rank).filter("place <= 2")

    # Tied teams share their places equally, which is the expected value of drawing lots.
    standings_window = Window.partitionBy("ending", "group_no").orderBy(F.desc("total"))
    top_two = (
        repartition_by_keys(leaders, ["ending", "group_no"], n_leaders)
        .withColumn("place", F.rank().over(standings_window))
        .filter("place <= 2")
        .withColumn("level", F.count("*").over(standings_window) - F.col("place") + 1)
        .join(layouts.select("group_no", "is_exact", "odds"), "group_no")
        .withColumn("chance", _scenario_probability())
    )
    return top_two.groupBy("entry").agg(
        _top_n_probability(1).alias("p_first"), _top_n_probability(2).alias("p_top_two")
    )


def _scenario_layouts(
    contenders: DataFrame,
    deciding_fixtures: DataFrame,
    block_teams: int,
    lane_fixtures: int,
) -> DataFrame:
    """Compute each group's block, shard and scenario counts, and its first fixtures' ``odds``."""
    odds_struct = "struct(number, array(p_away, p_draw, p_home) AS p)"
    leading_odds = f"if(number <= {EXACT_FIXTURES}, {odds_struct}, NULL)"
    fixtures = deciding_fixtures.groupBy("group_no").agg(
        F.count("*").alias("n_fixtures"),
        F.expr(f"sort_array(collect_list({leading_odds})).p AS odds"),
    )
    n_shards = F.least(
        F.floor(F.max("n_open") / lane_fixtures) + 1, F.lit(ENDINGS)
    ).cast("int")
    n_blocks = F.ceil(F.count("*") / block_teams)
    return (
        contenders.groupBy("group_no")
        .agg(
            F.count("*").alias("n_teams"),
            n_blocks.alias("n_blocks"),
            n_shards.alias("n_lanes"),
        )
        .join(fixtures, "group_no", "left")
        .fillna(0, ["n_fixtures"])
        .withColumn("is_exact", F.col("n_fixtures") <= EXACT_FIXTURES)
        .withColumn(
            "n_endings", F.expr(f"if(is_exact, int(pow(3, n_fixtures)), {ENDINGS})")
        )
    )


def _scenario_result() -> Column:
    """Return a fixture's outcome label: a base-3 digit of the scenario if exact, else sampled."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "match_id", "ending"), 11)
        / 2.0**53
    )
    sampled = (uniform >= F.col("p_away")).cast("int") + (
        uniform >= 1 - F.col("p_home")
    ).cast("int")
    return F.when(F.col("is_exact"), F.expr("(ending div digit) % 3")).otherwise(
        sampled
    )


def _points_won() -> Column:
    is_win = F.col("result") == F.when(F.col("is_home") == 1, HOME_WIN).otherwise(
        AWAY_WIN
    )
    return F.when(is_win, 3).when(F.col("result") == DRAW, 1).otherwise(0)


def _scenario_probability() -> Column:
    factors = (
        f"coalesce(get(odds, {index})[int((ending div {3**index}) % 3)], 1D)"
        for index in range(EXACT_FIXTURES)
    )
    return F.expr(f"if(is_exact, {' * '.join(factors)}, 1D / {ENDINGS})")


def _top_n_probability(n: int) -> Column:
    """Return an aggregate over a team's scenarios for its probability of a top-``n`` finish."""
    share = F.expr(f"least(greatest({n + 1} - place, 0), level) / level")
    total = F.sum((F.col("chance") * share).cast("decimal(18, 17)"))
    return F.least(total.cast("double"), F.lit(1.0))
