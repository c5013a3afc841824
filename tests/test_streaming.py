"""Streams give the same tables whatever the batches, and survive being stopped mid-batch."""

import datetime
import itertools
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matchlytics.jobs.forecast import answer_matchups
from matchlytics.jobs.prepare import build_feature_tables
from matchlytics.jobs.train import train_model
from matchlytics.models.boosting import Boosting
from matchlytics.operators.elo import current_ratings
from matchlytics.plans import streams_sql
from matchlytics.scaling.joins import filter_by_keys
from matchlytics.schemas import TABLES
from matchlytics.sources.tables import load_table, table_path
from matchlytics.sources.versioned import VersionedTable
from matchlytics.streaming import forecasts, results
from matchlytics.streaming.feeds import read_feed
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

N_FILES = 3
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def run_interrupted(spark, awkward_dir, store, tmp_path, monkeypatch):
    """Stream one file per micro-batch, fail after the second batch's first write, and restart."""

    def create_feed(name):
        table = pq.read_table(table_path(awkward_dir, name))
        if name == "raw_matches":
            table = table.sort_by(
                [("received_at", "ascending"), ("match_id", "ascending")]
            )
        (tmp_path / name).mkdir()
        rows_per_file = -(-len(table) // N_FILES)
        for file_index in range(N_FILES):
            file = tmp_path / name / f"{file_index}.parquet"
            pq.write_table(table.slice(file_index * rows_per_file, rows_per_file), file)
            os.utime(file, (time.time() - 100 + file_index,) * 2)
        return read_feed(spark, str(tmp_path / name), TABLES[name], files_per_batch=1)

    original_write = VersionedTable.write
    second_batch_writes = itertools.count()

    def write_then_fail(table, rows, version):
        original_write(table, rows, version)
        if version == 1 and next(second_batch_writes) == 0:
            raise InterruptedError("stopped mid-batch")

    def run(job, *table_names):
        feeds = [create_feed(name) for name in table_names]
        monkeypatch.setattr(VersionedTable, "write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped mid-batch"):
            job(*feeds, store).awaitTermination()
        job(*feeds, store).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "feeds", "table"),
    [
        (
            results.stream_result_upserts,
            ["result_updates"],
            results.newest_results_table,
        ),
        (results.stream_elo_ratings, ["raw_matches"], results.rated_matches_table),
        (results.stream_team_form, ["ranked_matches"], results.live_form_table),
        (results.stream_late_results, ["raw_matches"], results.lateness_table),
        (
            forecasts.stream_forecast_monitor,
            ["match_tips", "raw_matches"],
            forecasts.monthly_scores_table,
        ),
    ],
)
def test_resumed_stream_matches_batch_sql(
    run_interrupted, awkward_dir, store, job, feeds, table
):
    run_interrupted(job, *feeds)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), awkward_dir)
    assert table(store).latest() == N_FILES - 1
    assert_same_rows(table(store).read().select(*expected.column_names), expected)


def test_state_store_deduplicates_updates_across_restarts(spark, store, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    sent_at = datetime.datetime(2026, 1, 1)

    def process_batches(batches):
        # Each batch contains a new update and a duplicate of update `batch // 2`.
        for batch in batches:
            rows = [
                (i, sent_at, False, i % 7, 1, *[None] * 6) for i in (batch, batch // 2)
            ]
            pq.write_table(
                samples.as_arrow("result_updates", rows), feed_dir / f"{batch}.parquet"
            )
            os.utime(feed_dir / f"{batch}.parquet", (time.time() - 100 + batch,) * 2)
        feed = read_feed(
            spark, str(feed_dir), TABLES["result_updates"], files_per_batch=1
        )
        query = results.stream_result_upserts(feed, store)
        query.awaitTermination()
        return query.lastProgress.stateOperators

    process_batches(range(20))
    (state,) = process_batches(range(20, 40))
    latest = results.newest_results_table(store).read()
    latest = latest.select("match_id", "update_id", "n_versions")
    assert to_sorted_rows(latest) == [
        (i, range(i, 40, 7)[-1], len(range(i, 40, 7))) for i in range(7)
    ]
    assert state.numRowsTotal == 40 and "rocksdbSstFileSize" in state.customMetrics
    assert sorted(os.listdir(store.path(""))) == ["checkpoints", "newest_results"]
    assert spark.conf.get(STATE_PROVIDER, None) is None


def test_configured_state_store_provider_is_preserved(
    spark, awkward_dir, store, configure
):
    provider = spark.conf.get(STATE_PROVIDER)
    configure({STATE_PROVIDER: provider})
    feed = read_feed(
        spark, table_path(awkward_dir, "raw_matches"), TABLES["raw_matches"]
    )
    query = results.stream_late_results(feed, store)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" not in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get(STATE_PROVIDER, None) == provider


def test_pending_tips_are_preaggregated_until_the_result_arrives(
    spark, store, tmp_path
):
    history = samples.results(spark, samples.TEN_MATCHES).filter("match_id = 1")
    history = history.withColumns({"home_score": F.lit(2), "away_score": F.lit(0)})
    tips = spark.range(3000).selectExpr(
        "id AS tip_id",
        "1L AS match_id",
        "if(id % 3 = 0, 'right', 'wrong') AS forecaster",
        "timestamp_ntz'2026-01-01' AS issued_at",
        "if(id % 3 = 0, 0.25D, 0.5D) AS p_away",
        "0.25D AS p_draw",
        "if(id % 3 = 0, 0.5D, 0.25D) AS p_home",
    )

    def ingest_and_score(**tables):
        for name, df in tables.items():
            df.write.mode("append").parquet(str(tmp_path / name))
        feeds = (
            read_feed(spark, str(tmp_path / name), TABLES[name]) for name in tables
        )
        forecasts.stream_forecast_monitor(*feeds, store).awaitTermination()
        scores = forecasts.monthly_scores_table(store).read()
        perplexity = F.round(F.exp("log_loss"), 9)
        return to_sorted_rows(
            scores.select("forecaster", "n_tips", "accuracy", perplexity)
        )

    assert (
        ingest_and_score(
            match_tips=tips.filter("tip_id < 1500"), raw_matches=history.limit(0)
        )
        == []
    )
    expected = [("right", 1000, 1.0, 2.0), ("wrong", 2000, 0.0, 4.0)]
    assert ingest_and_score(match_tips=tips, raw_matches=history) == expected
    assert ingest_and_score(match_tips=tips, raw_matches=history) == expected
    assert store.live("waiting_tips").read().count() == 6


def test_live_table_compacts_files_and_pushes_down_key_filters(spark, store, capsys):
    for batches in (range(20), range(20, 40)):
        table = store.live("received", order=["update_id"])
        for batch in batches:
            table.write(
                spark.range(batch, batch + 1, numPartitions=1).toDF("update_id"), batch
            )

    assert table.latest() == 39 and table.read().count() == 40
    assert len(table.read().inputFiles()) == 5
    assert len(os.listdir(table.path)) == 10 and len(table.superseded()) == 5
    keys = spark.createDataFrame([(3,), (38,), (10**6,)], ["update_id"])
    matched = filter_by_keys(table.read(), keys, ["update_id"])
    matched.explain("formatted")
    assert "LessThanOrEqual(update_id,38)),And(GreaterThan" in capsys.readouterr().out
    assert matched.count() == 2


def test_polling_stream_updates_ratings_as_files_arrive(spark, store, tmp_path):
    history = samples.results(spark, samples.TEN_MATCHES)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    feed = read_feed(spark, str(feed_dir), TABLES["raw_matches"])
    query = results.stream_elo_ratings(feed, store, every="100 milliseconds")
    try:
        for file_index, predicate in enumerate(["match_id <= 4", "match_id > 4"]):
            pq.write_table(history.filter(predicate).toArrow(), tmp_path / "arriving")
            (tmp_path / "arriving").rename(feed_dir / f"{file_index}.parquet")
            # A poll that began before the file arrived can end the first wait early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    live_ratings = results.live_ratings_table(store).read()
    assert_same_rows(
        live_ratings, current_ratings(history).select(*live_ratings.columns)
    )


def test_requests_are_scored_or_rejected_exactly_once(
    run_interrupted, spark, awkward_dir, store
):
    build_feature_tables(table_path(awkward_dir, "ranked_matches"), store)
    train_model(store, Boosting(rounds=5))
    run_interrupted(forecasts.stream_matchup_scoring, "matchups")

    expected = answer_matchups(load_table(spark, awkward_dir, "matchups"), store)
    expected = expected.withColumnRenamed("status", "reason")
    predictions = forecasts.predictions_table(store).read()
    rejected = forecasts.rejected_requests_table(store).read()
    assert_same_rows(
        predictions, expected.filter("reason = 'ok'").select(*predictions.columns)
    )
    assert_same_rows(
        rejected, expected.filter("reason <> 'ok'").select(*rejected.columns)
    )
