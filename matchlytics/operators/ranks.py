"""Ranks derived from Elo ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.probability import round_rating
from matchlytics.functions.results import match_year
from matchlytics.operators.elo import closing_rating, current_ratings, elo_ratings
from matchlytics.operators.elo_replay import rating_steps
from matchlytics.operators.matches import (
    FIRST_YEAR,
    conform_matches,
    max_group_sizes,
    max_pool_size,
    filter_since_year,
)
from matchlytics.scaling.windows import ranks, with_row_numbers
from matchlytics.schemas import MATCH_ORDER, POOL, RESULTS, SIDES, TEAM
from matchlytics.session import max_group_rows

_POOL_YEAR_KEY = ["pool_id", "match_year"]


def yearly_rank(rated: DataFrame, at_most: int | None = None) -> DataFrame:
    """Rank each pool-year's matches by descending pre-match rating, separately for home and away.

    Unlike in ``point_in_time_ranks``, ``home_rank`` and ``away_rank`` rank match rows rather than
    teams, and they have look-ahead because they depend on the later matches of the year.
    """
    sides = ("home", "away")
    strengths = {f"{side}_strength": round_rating(f"{side}_elo") for side in sides}
    orders = {
        f"{side}_rank": [F.desc(f"{side}_strength"), *MATCH_ORDER] for side in sides
    }
    keyed = rated.withColumns({"match_year": match_year(), **strengths})
    ranked = with_row_numbers(keyed, _POOL_YEAR_KEY, orders, at_most).drop(
        "match_year", *strengths
    )
    return ranked.withColumns({name: F.col(name).cast("double") for name in orders})


def prepare_matches(
    results: DataFrame, min_year: int = FIRST_YEAR, n_usable: int | None = None
) -> DataFrame:
    """Compute ratings over the full history, then return ranked matches from ``min_year`` onward.

    Pool sizes come from an initial two-column scan. The scan is skipped if ``n_usable``, the
    number of usable results, shows that all of them fit in a single task.
    """
    row_limit = max_group_rows(results.sparkSession)
    fits_in_task = n_usable is not None and n_usable <= row_limit
    pool_size, pool_year_size = (
        (n_usable, n_usable) if fits_in_task else max_group_sizes(results)
    )
    # Tournament names can be long, so exclude them from the single task that sorts a hot pool.
    has_hot_pool = pool_size > row_limit
    columns = [
        name for name in RESULTS.names if not (has_hot_pool and name == "tournament")
    ]
    rated = elo_ratings(results, keep=columns, at_most=pool_size)
    ranked = yearly_rank(filter_since_year(rated, min_year), pool_year_size)
    if has_hot_pool:
        tournaments = filter_since_year(results, min_year).select(
            "match_id", "tournament"
        )
        # A provably unique join key lets Spark eliminate the join if tournament is never read.
        tournaments = tournaments.repartition("match_id").dropDuplicates(["match_id"])
        ranked = ranked.join(tournaments, "match_id", "left")
    return conform_matches(ranked)


def elo_leaderboard(results: DataFrame) -> DataFrame:
    """Return each team's current and peak rating and its rank (``place``) within its pool."""
    pool_size = max_pool_size(results)
    ratings = current_ratings(results, at_most=pool_size)
    return ranks(
        ratings, POOL, [round_rating("rating")], "place", at_most=2 * pool_size
    )


def year_end_team_ranks(results: DataFrame) -> DataFrame:
    """Rank each year's active teams by closing rating and add their previous year's rank."""
    sizes = max_group_sizes(results)
    rated = elo_ratings(results, keep=[*POOL, *SIDES, "match_date"], at_most=sizes.pool)
    year_end = rating_steps(rated).groupBy(*TEAM, match_year()).agg(closing_rating())
    ranked = ranks(
        year_end, _POOL_YEAR_KEY, [round_rating("rating")], "place", 2 * sizes.pool_year
    )
    previous_year_window = (
        Window.partitionBy(*TEAM).orderBy("match_year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_place", F.max("place").over(previous_year_window)
    )
