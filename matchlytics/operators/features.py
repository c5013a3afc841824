"""The five model features, for past matches and for upcoming matchups."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.results import match_year, outcome_label, rank_gap
from matchlytics.operators.form import FORM_COLUMNS, team_results, with_form
from matchlytics.operators.matches import IS_HOME, side_value
from matchlytics.operators.requests import valid_matchups
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import broadcast_if_small, lookup
from matchlytics.schemas import FEATURES, POOL, TEAM
from matchlytics.session import shuffle_partitions
from matchlytics.sources.scratch import materialize

# Default form for a side with no previous matches.
COLD_START_DEFAULTS = {
    "home_form": 1.0,
    "away_form": 1.0,
    "home_goal_diff_form": 0.0,
    "away_goal_diff_form": 0.0,
}

# Without ranks, the sides are treated as equal, unless a model has learned otherwise.
FEATURE_DEFAULTS = {"rank_gap": 0.0, **COLD_START_DEFAULTS}

# Defaults for a bracket entrant whose name is not in the match history.
UNKNOWN_TEAM_DEFAULTS = {
    "form_pts_last5": 1.5,
    "avg_goal_diff_last5": 0.0,
    "team_rank": 100.0,
}

TRAINING_COLUMNS = ["match_id", "pool_id", "match_date", *FEATURES, "result"]

# A (team, date) join key with more rows than this on the home or away side is salted.
_DAY_SKEW_THRESHOLD = 32


def side_column_names(side: str) -> dict[str, str]:
    """Map the team, form and rank columns to their names for the ``home`` or ``away`` side."""
    return {
        "team": f"{side}_team",
        "form_pts_last5": f"{side}_form",
        "avg_goal_diff_last5": f"{side}_goal_diff_form",
        "team_rank": f"{side}_rank",
    }


def fill_cold_start(features: DataFrame) -> DataFrame:
    """Fill missing form with ``COLD_START_DEFAULTS``."""
    return features.fillna(COLD_START_DEFAULTS)


def model_input(name: str, default: float | None) -> str:
    """Build SQL that clamps a feature to a finite double, using ``default`` for null or NaN."""
    default_sql = "NULL" if default is None else f"{default}D"
    return f"if(nanvl({name}, NULL) IS NULL, {default_sql}, greatest(-1e300, least(1e300, {name})))"


def assemble_features(defaults: Mapping[str, float] = FEATURE_DEFAULTS) -> list[Column]:
    """Return the five features in order, all finite. Missing values get their default, or null."""
    return [
        F.expr(f"{model_input(name, defaults.get(name))} AS {name}")
        for name in FEATURES
    ]


def side_features(team_log: DataFrame, side: str) -> DataFrame:
    """Select the ``home`` or ``away`` team log rows, renaming team and form for that side."""
    side_rows = team_log.filter(F.col("is_home") == IS_HOME[side])
    return side_rows.select(
        "match_id", "match_date", *TEAM, *FORM_COLUMNS
    ).withColumnsRenamed(side_column_names(side))


def attach_form(
    matches: DataFrame,
    team_log: DataFrame,
    on: Literal["date_team", "match_id"] = "date_team",
) -> DataFrame:
    """Join both sides' form from the stored team log onto the matches.

    Joined on ``date_team``, a team's same-day matches each receive all of that day's form
    values, so the join fans out. Joined on ``match_id``, every match stays one row.
    """
    if on not in ("date_team", "match_id"):
        raise ValueError(f"on must be 'date_team' or 'match_id', not {on!r}")
    cols_by_side = {
        side: [side_column_names(side)[name] for name in FORM_COLUMNS]
        for side in ("home", "away")
    }
    output_cols = [*matches.columns, *cols_by_side["home"], *cols_by_side["away"]]
    if on == "match_id":
        # The log is stored by team, so partial aggregation before the shuffle would save nothing.
        match_form = (
            team_log.repartition("match_id")
            .groupBy("match_id")
            .agg(*_form_pivot_columns())
        )
        return matches.join(match_form, "match_id", "left").select(*output_cols)

    daily_counts = team_log.groupBy(*TEAM, "match_date", "is_home").count()
    skewed_keys = materialize(daily_counts.filter(F.col("count") > _DAY_SKEW_THRESHOLD))
    n_skewed = skewed_keys.count()
    for side, form_cols in cols_by_side.items():
        join_keys = [*POOL, f"{side}_team", "match_date"]
        form = side_features(team_log, side).select(*join_keys, *form_cols)
        if n_skewed:
            side_skewed_keys = skewed_keys.filter(
                F.col("is_home") == IS_HOME[side]
            ).drop("is_home")
            key_counts = broadcast_if_small(
                side_skewed_keys.toDF(*join_keys, "_crowd"), n_skewed
            )
            matches, form, join_keys = _salt_skewed_keys(
                matches, form, key_counts, join_keys
            )
        matches = matches.join(form, join_keys, "left")
    return matches.select(*output_cols)


def _salt_skewed_keys(
    matches: DataFrame, form: DataFrame, key_counts: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt a skewed key's matches by id, and replicate its form rows for every salt value.

    The join output is far larger than the input, which is all that adaptive execution can see.
    """
    max_salts = 8 * shuffle_partitions(matches.sparkSession)
    n_salts = F.least(F.coalesce("_crowd", F.lit(1)), F.lit(max_salts))
    salted_keys = [*join_keys, "_lane"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(key_counts, join_keys, "left").withColumn("_lane", salt)
        return repartition_by_keys(salted.drop("_crowd"), salted_keys)

    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        salt_and_repartition(matches, F.pmod(F.xxhash64("match_id"), n_salts)),
        salt_and_repartition(form, all_salts),
        salted_keys,
    )


def _form_pivot_columns() -> list[Column]:
    """Return aggregates that pivot a match's two log rows into its four form columns."""
    return [
        side_value(name, side).alias(side_column_names(side)[name])
        for side in IS_HOME
        for name in FORM_COLUMNS
    ]


def training_set(
    matches: DataFrame,
    team_log: DataFrame,
    on: Literal["date_team", "match_id"] = "date_team",
) -> DataFrame:
    """Build labelled model input from the stored match table and team log."""
    labelled = attach_form(matches, team_log, on).withColumns(
        {
            "rank_gap": rank_gap("home_rank", "away_rank"),
            "result": outcome_label("home_goals", "away_goals"),
        }
    )
    return fill_cold_start(labelled.select(*TRAINING_COLUMNS))


def match_features(matches: DataFrame) -> DataFrame:
    """Build a labelled row per usable match with no stored log or join; missing form stays null."""
    sides = with_form(team_results(matches)).withColumns(
        {
            "rank_gap": rank_gap("team_rank", "opponent_rank"),
            "result": outcome_label("goals_for", "goals_against"),
        }
    )
    pivoted = sides.groupBy("match_id", "pool_id", "match_date").agg(
        *(side_value(name, "home").alias(name) for name in ("rank_gap", "result")),
        *_form_pivot_columns(),
    )
    return pivoted.select(*TRAINING_COLUMNS)


def feature_profile_by_year(features: DataFrame) -> DataFrame:
    """Compute summary statistics and null counts per feature and calendar year."""
    return (
        features.select(match_year(), *FEATURES)
        .unpivot("match_year", FEATURES, "feature", "value")
        .groupBy("feature", "match_year")
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.round(F.avg("value"), 9).alias("mean_value"),
            F.stddev_pop("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def check_matchups(matchups: DataFrame, latest_form: DataFrame) -> DataFrame:
    """Add a ``status`` to every matchup, and features from both teams' latest form if it is ok.

    The other statuses are ``missing_team``, ``same_team`` and ``unknown_team``. ``latest_form`` is
    read once per side, so it should be a stored table.
    """
    joined = matchups
    for side in ("home", "away"):
        form = latest_form.select(
            *TEAM, *FORM_COLUMNS, "team_rank", F.lit(True).alias(f"{side}_known")
        )
        form = form.withColumnsRenamed(side_column_names(side))
        joined = joined.join(form, [*POOL, f"{side}_team"], "left")
    status = """
        CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
             WHEN home_team = away_team THEN 'same_team'
             WHEN home_known AND away_known THEN 'ok'
             ELSE 'unknown_team' END"""
    checked = joined.withColumns(
        {"status": F.expr(status), "rank_gap": rank_gap("home_rank", "away_rank")}
    )
    features = (
        F.expr(f"if(status = 'ok', {name}, NULL) AS {name}") for name in FEATURES
    )
    return checked.select(*matchups.columns, "status", *features)


def matchup_features(matchups: DataFrame, latest_form: DataFrame) -> DataFrame:
    """Return matchups between two different known teams, with their features; nulls are kept."""
    checked = check_matchups(valid_matchups(matchups), latest_form)
    return checked.filter(F.col("status") == "ok").drop("status")


def form_with_defaults(teams: DataFrame, latest_form: DataFrame) -> DataFrame:
    """Add ``known`` and each team's latest form and rank.

    An unknown team gets ``UNKNOWN_TEAM_DEFAULTS``; a known team's nulls stay null.
    """
    form = latest_form.selectExpr(*TEAM, "true AS known", *UNKNOWN_TEAM_DEFAULTS)
    filled_cols = {
        name: F.when(F.col("known"), F.col(name)).otherwise(default)
        for name, default in UNKNOWN_TEAM_DEFAULTS.items()
    }
    return lookup(teams, form, TEAM).withColumns(
        {**filled_cols, "known": F.isnotnull("known")}
    )


def matchup_features_with_defaults(
    matchups: DataFrame, latest_form: DataFrame
) -> DataFrame:
    """Like ``matchup_features``, but keep unknown teams and give them ``UNKNOWN_TEAM_DEFAULTS``."""
    df = valid_matchups(matchups)
    for side in ("home", "away"):
        df = form_with_defaults(
            df.withColumnRenamed(f"{side}_team", "team"), latest_form
        )
        df = df.drop("known").withColumnsRenamed(side_column_names(side))
    df = df.withColumn("rank_gap", rank_gap("home_rank", "away_rank"))
    return df.select(*matchups.columns, *FEATURES)
