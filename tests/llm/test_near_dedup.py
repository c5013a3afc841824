"""Tests for DartMinHash estimates and near-duplicate clustering against brute-force references."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.llm import near_dedup
from matchlytics.llm.arrays import sizes_to_offsets
from matchlytics.llm.components import EDGE_SCHEMA, find_roots
from matchlytics.llm.darts import dart_minhash
from matchlytics.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from matchlytics.llm.shingles import ShingleMatcher
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def brute_force_near_dedup(rows):
    shingle_counts = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    cluster_ids = {doc_id: doc_id for doc_id in shingle_counts}
    for a, b in itertools.combinations(shingle_counts, 2):
        if (shingle_counts[a] & shingle_counts[b]).total() / (
            shingle_counts[a] | shingle_counts[b]
        ).total() >= 0.8:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (5, 0.05), (40, 300.0), (30_000, 2.0)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    a, b = scale * rng.uniform(0.1, 1, (2, size))
    batch = (
        np.tile(elements, 2),
        np.concatenate([a, b]),
        sizes_to_offsets([size, 0, size]),
    )
    signature_a, empty_signature, signature_b = dart_minhash(*batch, 4000)
    exact_jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(exact_jaccard, abs=0.03)
    assert not empty_signature.any()
    assert (
        dart_minhash(elements[::-1], a[::-1], sizes_to_offsets([size]), 4000)
        == signature_a
    ).all()


def test_connected_components_resolve_long_chains_across_tasks(spark, limit_groups):
    limit_groups(20)
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*zip(nodes, nodes[1:]), *((1000, 1000 + i) for i in range(50))]
    random.Random(1).shuffle(edges)
    roots = dict(find_roots(spark.createDataFrame(edges, EDGE_SCHEMA)).collect())
    assert roots == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        range(1001, 1050), 1000
    )


@pytest.mark.parametrize("block_load", [1_000_000, 12_000])
def test_matches_brute_force(spark, block_load):
    rng = random.Random(5)
    texts = [generate_text(seed, 80) for seed in range(20)]
    texts += [apply_random_edits(generate_text(100, 300), rng, 1) for _ in range(30)]
    texts += [
        apply_random_edits(generate_text(101, 50), rng, rng.randint(1, 2))
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(102, 100)} {generate_text(200 + seed, 8 + seed)}"
        for seed in range(25)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda x, _: apply_random_edits(x, rng, 1),
        initial=generate_text(103, 70),
    )
    texts += ["a b c " * 30, "a b c " * 33, "a b c " * 90, texts[0], texts[1].upper()]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    matcher = ShingleMatcher(block_load=block_load)
    actual = cluster_near_duplicates(documents(spark, rows), matcher).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_near_dedup(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_large_bucket_resamples_leaders_when_initial_leaders_do_not_match(
    spark, monkeypatch
):
    # Most copies with two edits do not match each other, but they match those with one.
    rng = random.Random(6)
    rows = [
        (i, apply_random_edits(generate_text(1, 150), rng, 1 if i % 4 == 0 else 2))
        for i in range(400)
    ]
    original_bucket_members = near_dedup._bucket_members
    original_tiles = near_dedup._tiles
    outer_blocks = []

    def assign_self_as_leader(*args):
        return original_bucket_members(*args).withColumn("leader", F.col("node"))

    def spy_tiles(unresolved_df):
        outer_blocks.extend(row.outer for row in unresolved_df.collect())
        return original_tiles(unresolved_df)

    monkeypatch.setattr(near_dedup, "_bucket_members", assign_self_as_leader)
    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    actual = cluster_near_duplicates(
        documents(spark, rows), ShingleMatcher(block_load=8000)
    ).collect()
    assert {row.class_id for row in actual} == {0}
    # Without resampling leaders, the largest bucket would be split into about 50 blocks.
    assert max(outer_blocks, default=0) <= 4


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    large_text = generate_text(1, 200_000)
    unique_rows = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "two words"),
        (7, large_text),
        (7, "same id"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "two words"),
        (6, "Two, words!"),
        (8, f"{large_text} more"),
        (None, "?!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicate_rows, *unique_rows, (None, "no id", None, None)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [*unique_rows, (None, "no id")]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
