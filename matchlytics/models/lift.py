"""Measure the five-feature model's out-of-time lift over an Elo-only baseline."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import row_log_loss
from matchlytics.models.boosting import Boosting
from matchlytics.models.elo_baseline import elo_baseline
from matchlytics.models.outcome import fit_outcome_model, predict_proba
from matchlytics.operators.evaluation import accuracy, log_loss
from matchlytics.operators.features import match_features
from matchlytics.operators.matches import is_since
from matchlytics.operators.ranks import prepare_matches
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.schemas import OUTCOMES, PROBABILITIES
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

LIFT_SCHEMA = (
    "model string, n_train long, n_test long, "
    "accuracy double, log_loss double, lift double, lift_error double"
)


def lift_over_elo(
    results: DataFrame, from_year: int, settings: Boosting = Boosting()
) -> DataFrame:
    """Return ``LIFT_SCHEMA`` rows for three models trained on matches played before ``from_year``.

    ``class_shares`` uses only the class priors, ``elo_only`` the rating gap, and ``full`` all five
    features. All are evaluated on the same played matches from that year on. ``lift`` is the mean
    log-loss reduction relative to ``elo_only``, and ``lift_error`` is the standard error of the
    per-match differences. The result is empty if either the train or the test set is empty.
    """
    spark = results.sparkSession
    is_test = is_since(from_year)

    def compare_models() -> DataFrame:
        prepared = materialize(prepare_matches(results))
        played = prepared.dropna(subset=["home_goals", "away_goals"]).select("match_id")
        labelled = materialize(
            match_features(prepared).join(played, "match_id", "semi")
        )
        train = labelled.filter(~is_test)
        test = labelled.filter(is_test)
        class_counts = dict(train.groupBy("result").count().collect())
        n_train = sum(class_counts.values())
        if not n_train or test.isEmpty():
            return spark.createDataFrame([], LIFT_SCHEMA)

        model, baseline = run_concurrently(
            spark,
            lambda: fit_outcome_model(train, settings),
            lambda: elo_baseline(results, from_year),
        )
        elo_forecasts = baseline.select(
            "match_id",
            _forecast_struct("elo_only", map(F.col, PROBABILITIES)).alias("elo_only"),
            row_log_loss("result").alias("elo_loss"),
        )
        priors = (F.lit(class_counts.get(result, 0) / n_train) for result in OUTCOMES)
        full_forecast = _forecast_struct("full", map(F.col, PROBABILITIES))
        forecasts = F.array(
            _forecast_struct("class_shares", priors), "elo_only", full_forecast
        )
        loss_reduction = F.col("elo_loss") - row_log_loss("result")
        return (
            predict_proba(model.in_bulk(), test)
            .join(elo_forecasts, "match_id")
            .select("result", "elo_loss", F.inline(forecasts))
            .groupBy("model")
            .agg(
                F.lit(n_train).cast("long").alias("n_train"),
                F.count("*").alias("n_test"),
                accuracy(),
                log_loss(),
                F.avg(loss_reduction).alias("lift"),
                (F.stddev_pop(loss_reduction) / F.sqrt(F.count("*"))).alias(
                    "lift_error"
                ),
            )
        )

    return materialize_and_cleanup(spark, compare_models)


def _forecast_struct(model_name: str, probs: Iterable[Column]) -> Column:
    prob_cols = (prob.alias(name) for prob, name in zip(probs, PROBABILITIES))
    return F.struct(F.lit(model_name).alias("model"), *prob_cols)
