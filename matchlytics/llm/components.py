"""Group duplicates by finding connected components over edges between integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import roots
from matchlytics.scaling.components import component_roots
from matchlytics.scaling.joins import lookup
from matchlytics.session import max_group_rows
from matchlytics.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def find_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges (``EDGE_SCHEMA``) to one per node, pointing to its component's smallest node."""
    return component_roots(edges, ("node", "root"), shortcut=_contract_edges)


def with_component(nodes: DataFrame, node_roots: DataFrame) -> DataFrame:
    """Add a ``component`` column holding each node's root, or the node itself if it has none."""
    joined = nodes.join(node_roots, "node", "left")
    return joined.select(*nodes.columns, F.coalesce("root", "node").alias("component"))


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add a ``smallest`` column holding the minimum of ``value_col`` in each node's component."""
    assigned_nodes = materialize(with_component(nodes, find_roots(edges)))
    component_mins = assigned_nodes.groupBy("component").agg(
        F.min(value_col).alias("smallest")
    )
    return lookup(assigned_nodes, component_mins, ["component"]).drop("component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of edges locally in each task, avoiding most join iterations."""
    max_rows = max_group_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= max_rows:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, n_rows = [], 0
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    n_partitions = max(1, math.ceil(edges.count() / max_rows))
    return edges.coalesce(n_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    root = nodes[roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": nodes[root != nodes], "root": root[root != nodes]})
