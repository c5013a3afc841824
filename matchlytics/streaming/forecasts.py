"""Streaming predictions for matchup requests and accuracy metrics for external forecasters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlytics.functions.probability import row_log_loss
from matchlytics.functions.results import outcome_label
from matchlytics.jobs.forecast import read_latest_form
from matchlytics.jobs.train import load_saved_model
from matchlytics.models.forecasts import predict_matchups
from matchlytics.operators.evaluation import is_correct
from matchlytics.operators.matches import has_scores
from matchlytics.operators.requests import REQUEST_COLUMNS
from matchlytics.operators.tips import TIP_COLUMNS, filter_valid_tips
from matchlytics.scaling.joins import filter_by_keys
from matchlytics.schemas import OUTCOMES, PROBABILITIES, SCORES
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.versioned import VersionedTable
from matchlytics.streaming.feeds import start_foreach_batch, union_with_stored_rows

_TOTALS = ["n_tips", "n_correct", "total_loss"]


def predictions_table(store: Store) -> VersionedTable:
    """Return the table with one prediction per successfully scored request."""
    return store.live("answers")


def rejected_requests_table(store: Store) -> VersionedTable:
    """Return the table of requests that could not be scored, each with its ``reason``."""
    return store.live("refused_requests")


def monthly_scores_table(store: Store) -> VersionedTable:
    """Return the table of accuracy, log-loss and running totals per forecaster and month."""
    return store.live("monthly_forecaster_scores", "forecaster", "month_start")


def stream_matchup_scoring(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Score each request exactly once, even if it arrives late or is redelivered.

    The stored model and team form are snapshotted at startup, so retraining does not affect
    the running stream.
    """
    model = load_saved_model(store).in_bulk()
    latest_form = materialize(read_latest_form(store))
    predictions = predictions_table(store)
    rejected_requests = rejected_requests_table(store)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = materialize(predict_matchups(model, batch, latest_form))
        is_ok = F.col("status") == "ok"
        rejected = scored.filter(~is_ok).select(
            *REQUEST_COLUMNS, F.col("status").alias("reason")
        )
        predictions.write(
            scored.filter(is_ok).select(*REQUEST_COLUMNS, *PROBABILITIES), batch_id
        )
        rejected_requests.write(rejected, batch_id)

    deduplicated = requests.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])
    return start_foreach_batch(
        deduplicated, store, "matchup_scoring", score_batch, every, stateful=True
    )


def stream_forecast_monitor(
    tips: DataFrame, results: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``monthly_scores_table``; a tip may arrive before or after its result.

    Rows are deduplicated by id in streaming state, which spreads a match with many tips over all
    tasks. A stream-stream join would skew those tips into one task. Instead, each batch's tips are
    aggregated per match and forecaster, and only the aggregates still awaiting a result are stored.
    """
    pending_tips = store.live("waiting_tips", order=["match_id"])
    settled_matches = store.live("settled_matches", order=["match_id"])
    scores = monthly_scores_table(store)
    outcomes = results.filter(has_scores() & F.isnotnull("match_date")).select(
        "match_id",
        F.trunc("match_date", "month").alias("month_start"),
        outcome_label(*SCORES).alias("result"),
    )
    metrics = {
        "accuracy": F.col("n_correct") / F.col("n_tips"),
        "log_loss": F.col("total_loss") / F.col("n_tips"),
    }

    def update_scores(batch: DataFrame, batch_id: int) -> None:
        is_tip = F.isnotnull("tip_id")
        join_keys = ["match_id", "result"]
        new_tips = materialize(
            _totals_by_possible_result(batch.filter(is_tip).select(*TIP_COLUMNS))
        )
        new_results = batch.filter(~is_tip).select(*outcomes.columns)
        settled_matches.write(new_results, batch_id)
        known_results = filter_by_keys(
            settled_matches.read(batch_id), new_tips, ["match_id"]
        )
        pending_tips.write(new_tips.join(known_results, "match_id", "anti"), batch_id)

        settled_tips = new_tips.join(known_results, join_keys)
        if (stored_tips := pending_tips.read_before(batch_id)) is not None:
            matched_tips = filter_by_keys(stored_tips, new_results, ["match_id"])
            settled_tips = settled_tips.unionByName(
                matched_tips.join(new_results, join_keys)
            )
        rows = union_with_stored_rows(
            settled_tips.select(*scores.key, *_TOTALS), scores, batch_id
        )
        totals = rows.groupBy(*scores.key).agg(
            *(F.sum(name).alias(name) for name in _TOTALS)
        )
        scores.write(totals.withColumns(metrics), batch_id)

    events = (
        filter_valid_tips(tips)
        .select(*TIP_COLUMNS)
        .unionByName(outcomes, allowMissingColumns=True)
    )
    deduplicated = events.dropDuplicates(["match_id", "tip_id"])
    return start_foreach_batch(
        deduplicated, store, "forecast_monitor", update_scores, every, stateful=True
    )


def _totals_by_possible_result(tips: DataFrame) -> DataFrame:
    """Pre-aggregate ``_TOTALS`` per match and forecaster for every possible result."""
    return (
        tips.withColumn("result", F.explode(F.lit(list(OUTCOMES))))
        .groupBy("match_id", "forecaster", "result")
        .agg(
            F.count("*").alias("n_tips"),
            F.count_if(is_correct()).alias("n_correct"),
            F.sum(row_log_loss("result")).alias("total_loss"),
        )
    )
