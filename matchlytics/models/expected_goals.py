"""Expected goals per team, using Poisson regression on attack and defence (Maher, 1982)."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.graphs.paired_fit import POISSON, fit_parameters
from matchlytics.operators.matches import (
    contested,
    is_since,
    max_pool_size,
    filter_since_year,
    team_perspectives,
    filter_usable,
)
from matchlytics.scaling.joins import lookup
from matchlytics.schemas import POOL, SCORES
from matchlytics.sources.scratch import materialize


def _parameter_key(kind: str, owner: Column | str) -> Column:
    return F.concat(F.lit(f"{kind}:"), owner)


def fit_goal_model(
    results: DataFrame,
    before_year: int,
    half_life_years: float = 10.0,
    prior: float = 4.0,
) -> DataFrame:
    """Fit the goal model and return a log-scale ``value`` per pool, ``kind`` and ``owner``.

    Each team has ``attack`` and ``defence`` parameters; ``home``, ``away`` and ``neutral`` each
    have a ``venue`` term. All are relative to the pool's ``level`` (its mean score), so the model
    works for both low- and high-scoring sports. The level with a null pool is the global mean.
    Match weights decay with age, and ``prior`` average pseudo-matches regularise teams with
    little data.
    """
    training = contested(results).filter(
        ~is_since(before_year) & (F.least(*SCORES) >= 0)
    )
    age_in_years = (
        F.datediff(F.lit(datetime.date(before_year, 1, 1)), "match_date") / 365.25
    )
    weight = F.pow(0.5, age_in_years / half_life_years)
    is_home = F.col("is_home") == 1
    venue = F.when(F.col("neutral"), "neutral").when(is_home, "home").otherwise("away")
    goal_totals = materialize(
        team_perspectives(training)
        .groupBy(
            *POOL,
            _parameter_key("attack", "team").alias("plus"),
            _parameter_key("defence", "opponent").alias("minus"),
            _parameter_key("venue", venue).alias("shared"),
        )
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * F.col("goals_for")).alias("total"),
        )
    )
    mean = ((F.sum("total") + 1) / (F.sum("n") + 1)).alias("mean")
    pool_means = materialize(goal_totals.rollup(*POOL).agg(mean))
    scaled = goal_totals.join(pool_means, POOL).withColumn(
        "total", F.col("total") / F.col("mean")
    )
    fitted = fit_parameters(scaled, POISSON, prior, 1e-4, 2 * max_pool_size(results))
    parts = F.split("name", ":", 2)
    return fitted.select(
        *POOL, parts[0].alias("kind"), parts[1].alias("owner"), "value"
    ).union(pool_means.select(*POOL, F.lit("venue"), F.lit("level"), F.log("mean")))


def predict_goals(parameters: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Predict home and away goals from fitted parameters, treating unseen teams as average."""

    def pivot_values(column: str, names: list[str]) -> Column:
        agg_exprs = (
            f"max(value) FILTER (WHERE {column} = '{name}') AS {name}" for name in names
        )
        return F.struct(*map(F.expr, agg_exprs))

    is_venue = F.col("kind") == "venue"
    venues = parameters.filter(is_venue).groupBy(*POOL)
    teams = parameters.filter(~is_venue).groupBy(*POOL, "owner")
    venue_terms = pivot_values("owner", ["level", "home", "away", "neutral"])
    joined = lookup(fixtures, venues.agg(venue_terms.alias("venue")), POOL)
    global_level = parameters.filter(F.isnull("pool_id")).agg(F.max("value")).first()[0]
    level = F.coalesce("venue.level", F.lit(global_level))
    for side in ("home", "away"):
        strengths = teams.agg(pivot_values("kind", ["attack", "defence"]))
        joined = lookup(
            joined, strengths.toDF(*POOL, f"{side}_team", side), [*POOL, f"{side}_team"]
        )

    def goals_expr(side: str, opponent: str) -> Column:
        venue = F.when(F.col("neutral"), F.col("venue.neutral")).otherwise(
            F.col(f"venue.{side}")
        )
        terms = (level, venue, F.col(f"{side}.attack"), -F.col(f"{opponent}.defence"))
        return F.exp(sum(F.coalesce(term, F.lit(0.0)) for term in terms))

    return joined.select(
        "match_id",
        (F.isnull("home") | F.isnull("away")).alias("cold_start"),
        goals_expr("home", "away").alias("home_expected_goals"),
        goals_expr("away", "home").alias("away_expected_goals"),
    )


def expected_goals(results: DataFrame, from_year: int) -> DataFrame:
    """Train on matches before ``from_year`` and predict every usable match from that year on."""
    parameters = materialize(fit_goal_model(results, from_year))
    return predict_goals(
        parameters, filter_since_year(filter_usable(results), from_year)
    )
