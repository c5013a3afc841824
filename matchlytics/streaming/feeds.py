"""Read folders as streams and write streams to a store with exactly-once semantics.

Each micro-batch writes the table version matching its batch ID and reads only earlier versions.
Spark replays an interrupted batch with the same ID and rows, so a restart neither loses nor
double-counts data. Redelivered rows are deduplicated by ID using Spark's state store, which is
persisted with the checkpoint.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlytics.scaling.joins import filter_by_keys
from matchlytics.sources import folders
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.store import Store
from matchlytics.sources.versioned import VersionedTable

# State never expires here, so keep it off-heap and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest first; also accepts a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        folder, separator, name = folders.escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the store's checkpoint for ``name``.

    The query triggers every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it
    processes all available data and stops. A ``stateful`` stream (one that deduplicates or
    aggregates) runs in update mode, emitting new and changed rows.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Evaluating a batch commits its state, which must happen exactly once regardless of
            # what ``process_batch`` reads.
            process_batch(materialize(batch_df) if stateful else batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _state_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update" if stateful else "append")
            .option("checkpointLocation", store.path(f"checkpoints/{name}"))
            .foreachBatch(process_batch_in_scope)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store configs to queries started inside the block."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def union_with_stored_rows(
    df: DataFrame, table: VersionedTable, batch_id: int
) -> DataFrame:
    """Union ``df`` with the rows that earlier batches stored under the same keys."""
    previous_df = table.read_before(batch_id)
    if previous_df is None:
        return df
    return df.unionByName(
        filter_by_keys(previous_df, df, table.key).select(*df.columns)
    )
