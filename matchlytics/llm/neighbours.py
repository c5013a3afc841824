"""Approximate nearest neighbours by inner product, with balanced posting lists (Chen et al., 2021).

Only the centroids and their graph are held in memory. The posting lists are stored as a table of
all vectors in equal-size shards, with boundary vectors replicated across lists. Each query
traverses the graph, selects the lists within a distance ratio of its nearest centroid, and is
routed to their shards. The ratio is calibrated against brute-force search so that recall holds for
any data distribution, and replicas are kept only if they reduce the number of postings scanned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets, expand_runs, flat, lists
from matchlytics.llm.centroids import CentroidGraph, transform_queries
from matchlytics.llm.sharing import share
from matchlytics.llm.vectors import (
    validate_embeddings,
    draw,
    inner_products,
    to_matrix,
    split_by_dimension,
)
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

_CANDIDATES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_REQUEST_SCHEMA = "vec_id long, vector array<double>, shard long, lists array<long>"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index of 2 * sqrt(n) posting lists, capped at ``max_lists``.

    Centroids are fitted on at most ``sample_values`` scalar values, and the distance ratio on at
    most ``trial_queries`` queries. A vector is assigned to up to ``replicas`` lists within
    ``closure`` times the distance to its nearest centroid; calibration may lower that to two.
    A long list spans multiple shards, and each task processes about ``shard_rows`` postings and
    ``lane_queries`` queries.
    """

    max_lists: int = 16_384
    sample_values: int = 8_000_000
    trial_queries: int = 200
    target_recall: float = 0.97
    replicas: int = 6
    closure: float = 1.15
    shard_rows: int = 32_768
    lane_queries: int = 4096


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index; ``sizes[r, i]`` counts postings in list ``i`` with 0-based replica ``r``."""

    graph: CentroidGraph
    postings: DataFrame
    sizes: np.ndarray
    settings: IndexSettings

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each posting list, followed by the total posting count."""
        return sizes_to_offsets(self.sizes.sum(axis=0))

    @property
    def homes(self) -> np.ndarray:
        """The number of primary (nearest-centroid) assignments in each list."""
        return self.sizes[0]

    def thinned(self, replicas: int) -> "PostingIndex":
        """Return an index that keeps each vector in at most its ``replicas`` nearest lists."""
        postings = self.postings.filter(F.col("replica") < replicas)
        settings = replace(self.settings, replicas=replicas)
        return PostingIndex(self.graph, postings, self.sizes[:replicas], settings)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours in ``embeddings``, or all if fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result follows
    ``NEIGHBOURS_SCHEMA``, excludes each query's own id, and is empty if either input is empty.

    ``score`` is the exact inner product in double precision, with ties broken by the smaller id.
    Rows with a null id or a vector rejected by ``validate_embeddings`` are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first. Each dimension gets its own index, and
    a query is compared only with vectors of the same dimension.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def compute() -> DataFrame:
        vectors_by_dim = split_by_dimension(select_valid_vectors(embeddings))
        results = []
        for dimension, query_vectors in split_by_dimension(
            select_valid_vectors(queries)
        ).items():
            if dimension in vectors_by_dim:
                index = build_index(vectors_by_dim[dimension], dimension, settings)
                index, ratio, _ = calibrate(
                    index, vectors_by_dim[dimension], query_vectors, k
                )
                results.append(search(index, query_vectors, k, ratio))
        empty_df = embeddings.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
        return reduce(DataFrame.union, results or [empty_df])

    return materialize_and_cleanup(embeddings.sparkSession, compute)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one valid ``vector`` per ``vec_id``."""
    return materialize(
        top_n_per_group(
            validate_embeddings(embeddings).dropna(), ["vec_id"], ["vector"]
        )
    )


def build_index(
    vectors: DataFrame, dimension: int, settings: IndexSettings
) -> PostingIndex:
    """Index the ``select_valid_vectors`` output for one dimension. Requires at least one row."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    n_vectors, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    n_lists = min(settings.max_lists, round(2 * math.sqrt(n_vectors)))
    sample_size = max(1, min(settings.sample_values // dimension, 64 * n_lists))
    sample = to_matrix(draw(vectors, F.col("vec_id"), n_vectors, sample_size)["vector"])
    graph = CentroidGraph.fit(sample, min(n_lists, len(sample)), max_norm)
    shared = share(vectors.sparkSession, graph)

    @F.arrow_udf("array<long>")
    def assign_lists(batch: pa.Array) -> pa.Array:
        list_ids = shared().assign(
            to_matrix(batch), settings.replicas, settings.closure
        )
        return lists(
            list_ids[list_ids >= 0], sizes_to_offsets((list_ids >= 0).sum(axis=1))
        )

    assigned = materialize(vectors.withColumn("lists", assign_lists("vector")))
    postings = assigned.select(
        "vec_id", "vector", F.posexplode("lists").alias("replica", "list")
    )
    counts = postings.groupBy("replica", "list").count().toArrow()
    sizes = np.zeros((settings.replicas, len(graph.centroids)), np.int64)
    sizes[counts["replica"].to_numpy(), counts["list"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return PostingIndex(graph, postings, sizes, settings)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top ``k`` neighbours of a small query set using one full scan."""
    shared = share(vectors.sparkSession, queries)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_block = np.arange(shared().num_rows), np.arange(batch.num_rows)
            yield from _top_k_candidates(
                shared(), pa.table(batch), [full_block], k
            ).to_batches()

    candidates = vectors.mapInArrow(scan, _CANDIDATES_SCHEMA)
    entries = F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score")
    pairs = candidates.select("query_id", entries)
    top_k = top_n_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def calibrate(
    index: PostingIndex, vectors: DataFrame, queries: DataFrame, k: int
) -> tuple[PostingIndex, float, float]:
    """Tune for the target recall on sampled queries; return the index, distance ratio and recall.

    More replicas allow a smaller ratio but lengthen every list, so the index is pruned to the
    replica count that minimizes the postings scanned by the sampled queries.
    """
    graph, settings = index.graph, index.settings
    sample = draw(
        queries, F.xxhash64("vec_id"), queries.count(), settings.trial_queries
    )
    exact_pairs = exact_neighbours(vectors, sample, k).select("query_id", "vec_id")
    ground_truth = vectors.join(F.broadcast(exact_pairs), "vec_id").toArrow()
    if not ground_truth.num_rows:
        return index, 1.0, 1.0

    points = transform_queries(to_matrix(sample["vector"]))
    query_idx = pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy()
    list_ids = graph.assign(
        to_matrix(ground_truth["vector"]), settings.replicas, settings.closure
    )
    list_ids = np.where(list_ids < 0, list_ids[:, :1], list_ids)
    distances = np.array(
        [graph.distances(point, slice(None)) for point in points]
    ).clip(1e-9)
    ratios = distances / distances.min(axis=1, keepdims=True)

    # Column r corresponds to an index with r + 1 replicas.
    required_ratios = np.minimum.accumulate(
        ratios[query_idx[:, None], list_ids], axis=1
    )
    thresholds = np.quantile(
        required_ratios, settings.target_recall, axis=0, method="higher"
    )
    costs = [
        (ratios <= t).sum(axis=0) @ sizes
        for t, sizes in zip(thresholds, index.sizes.cumsum(0))
    ]
    replicas = min(
        range(2, settings.replicas + 1), key=lambda n: costs[n - 1], default=1
    )
    index, list_ids = index.thinned(replicas), list_ids[:, :replicas]

    ratio = float(thresholds[replicas - 1]) + 1e-6
    while True:
        probed = np.zeros(distances.shape, bool)
        for probe_mask, point in zip(probed, points):
            probe_mask[graph.probe(point, ratio, index.homes, k + 1)] = True
        recall = float(probed[query_idx[:, None], list_ids].any(axis=1).mean())
        if (
            recall >= settings.target_recall
            or ratio > distances.max() / distances.min()
        ):
            return index, ratio, recall
        ratio += max(0.01, (ratio - 1) / 4)


def search(index: PostingIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return each query's top ``k`` neighbours from the lists within ``ratio`` of its nearest.

    Hot shards are salted: postings are replicated to several lanes, and queries are
    hash-partitioned across those lanes.
    """
    spark = queries.sparkSession
    settings = index.settings
    requests = materialize(_requests(index, queries, k, ratio))
    lanes = requests.groupBy("shard").agg(
        F.ceil(F.count("*") / settings.lane_queries).alias("n")
    )
    lanes = materialize(lanes)

    sizes = np.diff(index.starts)
    layout = pa.table(
        {"list": np.arange(len(sizes)), "start": index.starts[:-1], "size": sizes}
    )
    shard = F.expr(f"(start + pmod(xxhash64(vec_id), size)) div {settings.shard_rows}")
    postings = (
        index.postings.join(F.broadcast(spark.createDataFrame(layout)), "list")
        .select(shard.alias("shard"), "list", "vec_id", "vector")
        .join(lanes, "shard")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    )
    salted = requests.join(lanes, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("vec_id"), "n")
    )
    # Re-alias the columns to avoid ambiguous references, as both sides derive from ``lanes``.
    salted, postings = (
        repartition_by_keys(side.toDF(*side.columns), ["shard", "lane"]).groupBy(
            "shard", "lane"
        )
        for side in (salted, postings)
    )
    candidates = salted.cogroup(postings).applyInArrow(
        lambda left, right: _search_shard(left, right, k), _CANDIDATES_SCHEMA
    )

    # A vector ranks first in at most ``replicas`` candidate lists, so only the ``k * replicas``
    # lists with the highest top scores need to be merged.
    by_top_score = [F.get("scores", 0).desc(), F.get("ids", 0)]
    top_candidates = top_n_per_group(
        candidates, ["query_id"], by_top_score, k * settings.replicas
    )
    entries = F.zip_with(
        "scores", "ids", lambda score, id_: F.struct((0 - score).alias("x"), id_)
    )
    top_k = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list(entries)))), 1, k
    )
    return (
        top_candidates.groupBy("query_id")
        .agg(top_k.cast("array<struct<negated: double, vec_id: long>>").alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "entry"))
        .selectExpr(
            "query_id",
            "place + 1 AS rank",
            "entry.vec_id",
            "0 - entry.negated AS score",
        )
    )


def _requests(
    index: PostingIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Return one row per query and shard, with the posting lists to probe in that shard."""
    shared = share(queries.sparkSession, (index.graph, index.starts, index.homes))
    shard_rows = index.settings.shard_rows

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        graph, starts, primary_counts = shared()
        points = transform_queries(to_matrix(batch["vector"]))
        probed = [graph.probe(point, ratio, primary_counts, k + 1) for point in points]
        probed = [np.sort(ids[starts[ids] < starts[ids + 1]]) for ids in probed]
        list_ids, (query_idx, _) = np.concatenate(probed), expand_runs(
            [len(ids) for ids in probed]
        )
        first = starts[list_ids] // shard_rows
        last = (starts[list_ids + 1] - 1) // shard_rows
        probe_idx, shard_offset = expand_runs(last - first + 1)
        query_idx = query_idx[probe_idx]
        shard = first[probe_idx] + shard_offset
        offsets = np.flatnonzero(
            np.diff(query_idx, prepend=-1) | np.diff(shard, prepend=-1)
        )
        probes = lists(list_ids[probe_idx], np.append(offsets, len(probe_idx)))
        rows = batch.take(query_idx[offsets])
        return rows.append_column("shard", pa.array(shard[offsets])).append_column(
            "lists", probes
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                route(batch.slice(start, 256)) for start in range(0, len(batch), 256)
            )

    return repartition_by_keys(
        queries.select("vec_id", "vector"), ["vec_id"]
    ).mapInArrow(route_batches, _REQUEST_SCHEMA)


def _search_shard(requests: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    probed = flat(requests["lists"])
    stored = postings["list"].to_numpy()
    query_idx = pc.list_parent_indices(requests["lists"].combine_chunks()).to_numpy()
    blocks = [
        (query_idx[probed == i], np.flatnonzero(stored == i))
        for i in np.intersect1d(probed, stored)
    ]
    return _top_k_candidates(requests, postings, blocks, k)


def _top_k_candidates(
    requests: pa.Table,
    postings: pa.Table,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` ids across ``blocks`` of (query indices, posting indices).

    Matrix multiplication selects candidates, which are then rescored exactly. A query's k-th best
    score in any block is a lower bound used to prune candidates in the other blocks.
    """
    query_ids = requests["vec_id"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    query_idx = np.zeros(0, np.int64)
    row_idx = np.zeros(0, np.int64)
    score = np.zeros(0)
    if blocks:
        queries = to_matrix(requests["vector"])
        vectors = to_matrix(postings["vector"])
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        lower_bound = np.full(len(queries), -np.inf)
        candidates = []
        for query_rows, rows in blocks:
            for chunk in np.array_split(
                query_rows, math.ceil(len(query_rows) * len(rows) / 2**20)
            ):
                scores = queries[chunk] @ vectors[rows].T
                if len(rows) > k:
                    # One of the top k + 1 may be the query itself.
                    cutoff = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                    lower_bound[chunk] = np.fmax(
                        lower_bound[chunk], cutoff - tolerance[chunk]
                    )
                i, j = np.nonzero(scores >= lower_bound[chunk, None])
                candidates.append((chunk[i], rows[j], scores[i, j]))
        query_idx, row_idx, score = map(np.concatenate, zip(*candidates))
        is_eligible = (score >= lower_bound[query_idx]) & (
            vec_ids[row_idx] != query_ids[query_idx]
        )
        query_idx = query_idx[is_eligible]
        row_idx = row_idx[is_eligible]
        score = inner_products(queries, query_idx, vectors, row_idx)

    order = np.lexsort((vec_ids[row_idx], -score, query_idx))
    query_idx = query_idx[order]
    match_ids = vec_ids[row_idx[order]]
    score = score[order]
    is_first = np.ones(len(query_idx), bool)
    is_first[1:] = (query_idx[1:] != query_idx[:-1]) | (match_ids[1:] != match_ids[:-1])
    sizes = np.bincount(query_idx[is_first], minlength=len(query_ids))
    top_k = np.flatnonzero(is_first)[expand_runs(sizes)[1] < k]
    offsets = sizes_to_offsets(np.minimum(sizes, k))
    columns = {
        "ids": lists(match_ids[top_k], offsets),
        "scores": lists(score[top_k], offsets),
    }
    return pa.table({"query_id": query_ids, **columns})
