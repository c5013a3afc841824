"""Query plans for evaluating tips from external forecasters."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.models import recalibration
from matchlytics.operators import evaluation, tips
from matchlytics.operators.requests import valid_matchups
from matchlytics.plans.inputs import scored_tips, tips_and_results


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each tip into three labelled outcome rows with formatted percentages."""
    tips_df, results_df = tips_and_results(spark, data_dir)
    tips_with_teams_df = tips.deduplicate_tips(tips_df).join(
        valid_matchups(results_df), "match_id"
    )
    return tips.outcome_breakdown(tips_with_teams_df).select(
        "tip_id", "outcome_no", "match_id", "outcome", "probability", "percent_text"
    )


def forecaster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's accuracy and log loss."""
    return evaluation.forecast_scores(
        scored_tips(spark, data_dir), ["forecaster"], "n_tips"
    )


def forecaster_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 by forecaster and outcome, with macro and weighted means."""
    return evaluation.classification_report(
        scored_tips(spark, data_dir), ["forecaster"]
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's predicted probabilities with observed outcome rates."""
    return evaluation.calibration(scored_tips(spark, data_dir), ["forecaster"])


def forecasters_versus_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of each forecaster's latest tips with Elo's on the same matches."""
    return tips.forecasters_versus_elo(*tips_and_results(spark, data_dir))


def recalibrate_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's over- or underconfidence and the gain from recalibration."""
    return recalibration.recalibrate_forecasters(scored_tips(spark, data_dir))
