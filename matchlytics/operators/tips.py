"""Validation of external forecasters' predictions (tips) and evaluation against match results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import (
    elo_expected,
    knockout_prob,
    outcome_text,
    percent_text,
)
from matchlytics.functions.results import outcome_label
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.matches import has_scores
from matchlytics.operators.rating_reports import squared_error
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.schemas import PROBABILITIES, SCORES

TIP_COLUMNS = ["tip_id", "match_id", "forecaster", *PROBABILITIES]


def filter_valid_tips(tips: DataFrame) -> DataFrame:
    """Filter to tips whose three probabilities are all in [0, 1]; they need not sum to 1."""
    away_valid, draw_valid, home_valid = (
        F.col(name).between(0, 1) for name in PROBABILITIES
    )
    return tips.filter(away_valid & draw_valid & home_valid)


def deduplicate_tips(tips: DataFrame) -> DataFrame:
    """Return valid tips without redelivered duplicates. Revisions count as separate tips."""
    return filter_valid_tips(tips).select(*TIP_COLUMNS).distinct()


def settled_tips(tips: DataFrame, results: DataFrame) -> DataFrame:
    """Join deduplicated tips to matches that have both scores, adding the ``result``."""
    played = results.filter(has_scores()).select(
        "match_id", outcome_label(*SCORES).alias("result")
    )
    return deduplicate_tips(tips).join(played, "match_id")


def outcome_breakdown(forecasts: DataFrame) -> DataFrame:
    """Unpivot each forecast with team names into three display rows: home win, draw, away win."""

    def build_outcome(
        outcome_no: int, winner: Column | str, probability_col: str
    ) -> Column:
        return F.struct(
            F.lit(outcome_no).alias("outcome_no"),
            outcome_text(winner).alias("outcome"),
            F.col(probability_col).alias("probability"),
        )

    outcomes = F.array(
        build_outcome(1, "home_team", "p_home"),
        build_outcome(2, F.lit(None), "p_draw"),
        build_outcome(3, "away_team", "p_away"),
    )
    unpivoted = forecasts.select("*", F.inline(outcomes)).drop(*PROBABILITIES)
    return unpivoted.withColumn("percent_text", percent_text("probability"))


def forecasters_versus_elo(tips: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each forecaster's latest tips with Elo by mean squared error on the same matches."""
    newest_first = [F.desc("issued_at"), F.desc("tip_id")]
    latest_tips = top_n_per_group(
        filter_valid_tips(tips), ["match_id", "forecaster"], newest_first
    )
    rated = elo_ratings(results, keep=["match_id", *SCORES]).filter(has_scores())
    return (
        latest_tips.join(rated, "match_id")
        .groupBy("forecaster")
        .agg(
            F.count("*").alias("n_matches"),
            F.avg(squared_error(knockout_prob("p_home", "p_draw"))).alias("tip_error"),
            F.avg(squared_error(elo_expected("home_elo", "away_elo"))).alias(
                "elo_error"
            ),
        )
    )
