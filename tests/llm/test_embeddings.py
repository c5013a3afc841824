"""Test nearest-neighbour search and embedding deduplication against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchlytics.llm import neighbours
from matchlytics.llm.arrays import roots
from matchlytics.llm.centroids import CentroidGraph, transform_queries
from matchlytics.llm.embedding_dedup import cluster_duplicate_embeddings
from matchlytics.llm.neighbours import IndexSettings, nearest_neighbours
from matchlytics.llm.queries import embedding_neighbours
from matchlytics.llm.vectors import l2_normalize
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, 1.0, 1.0],
]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def generate_clustered_vectors(seed, size, dimension, noise):
    """Generate clustered vectors with varying norms; about a third are in the first cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, dimension)) * np.linspace(3, 0.5, dimension)
    cluster_ids = np.where(rng.random(size) < 1 / 3, 0, rng.integers(0, 40, size))
    points = centroids[cluster_ids] + rng.normal(scale=noise, size=(size, dimension))
    return points * rng.lognormal(0, 0.5, (size, 1))


@pytest.mark.parametrize("noise", [0.3, 30.0])
def test_neighbours_meet_target_recall_with_exact_scores(spark, noise):
    vectors = generate_clustered_vectors(1, 3000, 24, noise)
    df = table(spark, vectors)
    settings = IndexSettings(shard_rows=700, lane_queries=60, trial_queries=50)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, settings
    ).collect()

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(pairs) == len(actual) == len(expected)
    assert len(pairs & expected) / len(expected) >= 0.9
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id]) for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_neighbours_meet_target_recall_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    scores = np.where(
        ids[ids % 20 == 0, None] == ids, -np.inf, vectors[ids % 20 == 0] @ vectors.T
    )
    top_k = zip(ids[ids % 20 == 0], ids[np.argsort(-scores)[:, :20]])
    expected = {(query_id, vec_id) for query_id, vec_ids in top_k for vec_id in vec_ids}
    actual = (
        embedding_neighbours(spark, f"{data_root}/sf0.1")
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_calibration_prunes_redundant_replicas_but_keeps_every_vector(spark):
    unit_vectors = l2_normalize(np.random.default_rng(4).normal(size=(1000, 64)))
    vectors = neighbours.select_valid_vectors(table(spark, unit_vectors))
    full_index = neighbours.build_index(vectors, 64, IndexSettings(trial_queries=50))
    index, _, recall = neighbours.calibrate(full_index, vectors, vectors, 10)
    replica_counts = Counter(
        row.vec_id for row in index.postings.select("vec_id").collect()
    )
    assert (
        len(replica_counts) == 1000
        and 2 <= max(replica_counts.values()) == index.settings.replicas
    )
    assert replica_counts.total() == index.starts[-1] < full_index.starts[-1]
    assert recall >= index.settings.target_recall


def test_only_vectors_of_equal_dimension_are_compared(spark):
    vectors = [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [0.0, -1.0], [5.0]]
    vectors += [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.0, 2.0, 4.0]]
    df = spark.createDataFrame(enumerate(vectors), EMBEDDINGS_SCHEMA)
    actual = nearest_neighbours(df, df.filter("vec_id IN (0, 4, 5, 7)"), 1).collect()
    assert sorted(actual) == [(0, 1, 1, 2.0), (5, 1, 7, 17.0), (7, 1, 5, 17.0)]
    clusters = [row[1:3] for row in sorted(cluster_duplicate_embeddings(df).collect())]
    assert clusters == [(1, 0), (1, 0), (0, 2), (0, 3), (0, 4), (2, 5), (2, 5), (2, 5)]


def test_graph_probe_returns_posting_lists_within_distance_ratio():
    vectors = generate_clustered_vectors(2, 4000, 16, 0.4)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = CentroidGraph.fit(vectors, 200, 1.0)
    for query in transform_queries(vectors[:50]):
        distances = graph.distances(query, slice(None))
        probed = graph.probe(query, 1.2, np.ones(200), 1)
        assert set(probed) == set(np.flatnonzero(distances <= 1.2 * distances.min()))
    replica_counts = (graph.assign(vectors, 4, 1.15) >= 0).sum(axis=1)
    assert replica_counts.min() == 1 < replica_counts.max()


def test_neighbour_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(INVALID_EMBEDDINGS, 10)]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    actual = nearest_neighbours(df, df.filter("vec_id IN (0, 10, 12)"), 20).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("shard_rows", [100, 5])
def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark, shard_rows):
    df = table(spark, np.tile([0.1, 0.7, 0.3], (500, 1)))
    settings = IndexSettings(shard_rows=shard_rows)
    actual = nearest_neighbours(df, df.filter("vec_id = 1"), 3, settings).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 2, 3]


@pytest.mark.parametrize("block_rows", [150, 8192])
def test_duplicate_clusters_match_brute_force(spark, block_rows):
    vectors = generate_clustered_vectors(3, 1500, 20, 0.65)
    vectors[1400:] = vectors[:20].repeat(5, axis=0)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component = roots(len(vectors), *np.nonzero(adjacency))
    expected = [
        (i, adjacency[i].sum() - 1, component[i], component[i] == i)
        for i in range(1500)
    ]
    actual = cluster_duplicate_embeddings(
        table(spark, vectors), block_rows=block_rows
    ).collect()
    assert sorted(actual) == expected


def test_clustering_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1e200, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    rows += [(4, [-1e-200, 0.0]), (4, [-1e-200, 0.0]), (None, [-3.0, 0.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, *enumerate(INVALID_EMBEDDINGS, 10)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 2, 4, False)]
    expected += [(4, 2, 4, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 17)
    ]
    assert Counter(map(tuple, cluster_duplicate_embeddings(df).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_empty_or_single_row_input(spark, rows):
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(df, df, 5).collect() == []
    assert cluster_duplicate_embeddings(df).collect() == [(0, 0, 0, True)] * len(rows)
