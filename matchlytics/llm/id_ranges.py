"""Range partitioning and sorting of documents by id, with a single scan of the text column.

Spark's built-in range partitioning samples whole rows, so it reads every text twice. This module
computes partition boundaries from a sample of the id column alone. The sample only affects load
balancing; any boundaries give the same sort order.
"""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.session import shuffle_partitions

_SAMPLES_PER_PARTITION = 400
_MAX_SAMPLES = 4_000_000


def range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id and sort by ``doc_id`` and ``text``, with null ids last.

    Returns both columns and the partition id as ``part``. Rows with the same id go to the same
    partition. The partitions depend on the ids and the session's shuffle partition count, but not
    on how the input is partitioned.
    """
    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    boundaries = _partition_boundaries(
        input_df.select("doc_id"), shuffle_partitions(docs.sparkSession)
    )
    # Rounding large ids to doubles may put adjacent ids in one partition, but never reorders them.
    keyed_df = input_df.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(math.inf))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="place", outputCol="range"
    )
    return (
        bucketizer.transform(keyed_df)
        .select("doc_id", "text", F.col("range").cast("int").alias("part"))
        .repartitionById(len(boundaries) + 1, "part")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    )


def _partition_boundaries(ids: DataFrame, n_partitions: int) -> list[float]:
    """Return the sorted lower bounds of all partitions except the first (always at least one)."""
    sample_size = min(_SAMPLES_PER_PARTITION * n_partitions, _MAX_SAMPLES)
    n_rows = max(1, ids.count())
    sample_df = (
        ids.dropna()
        .filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_rows)) < sample_size)
        .distinct()
    )
    sample = np.sort(sample_df.toArrow()["doc_id"].to_numpy()).astype(float)
    if not len(sample) or n_partitions == 1:
        return [0.0]
    return np.unique(
        sample[np.arange(1, n_partitions) * len(sample) // n_partitions]
    ).tolist()
