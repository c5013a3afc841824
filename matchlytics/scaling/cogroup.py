"""A cogroup that streams its second input. Spark's cogroup loads both groups fully into memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_cogroups(
    buffered: DataFrame,
    streamed: DataFrame,
    key: str,
    n_keys: int,
    order_by: Sequence[str],
    combine: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``combine`` once per distinct ``key``, which must be an int from 0 to ``n_keys - 1``.

    ``combine`` receives the key's ``buffered`` rows as a table and its ``streamed`` rows as an
    iterator of Arrow batches sorted by ``order_by``. Each key gets its own partition, and Spark's
    sort spills to disk if the rows do not fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches, remaining = [], []
        for batch in batches:
            n_buffered = len(batch) - batch["held"].null_count
            buffered_batches.append(
                pa.RecordBatch.from_struct_array(batch["held"][:n_buffered])
            )
            if n_buffered < len(batch):
                remaining = chain([batch[n_buffered:]], batches)
                break
        if buffered_batches:
            streamed_batches = (
                pa.RecordBatch.from_struct_array(b["streamed"]) for b in remaining
            )
            yield from combine(
                pa.Table.from_batches(buffered_batches), streamed_batches
            )

    buffered = buffered.select(key, F.struct("*").alias("held"))
    streamed = streamed.select(key, F.struct("*").alias("streamed"))
    return (
        buffered.unionByName(streamed, allowMissingColumns=True)
        .repartitionById(n_keys, key)
        .sortWithinPartitions(
            F.isnull("held"), *(F.col("streamed")[name] for name in order_by)
        )
        .mapInArrow(process_partition, schema)
    )
