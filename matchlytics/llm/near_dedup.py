"""Near-duplicate document detection using DartMinHash signatures of weighted word shingles.

Documents whose signatures match on an entire band share an LSH bucket, and are linked if their
exact similarity meets the threshold. Buckets are never expanded into all candidate pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with its most frequent bucket leader, which connects a near-duplicate
   cluster of any size in linear time. Buckets that remain oversized resample their leaders until
   that stops reducing the remaining work.
3. Buckets that still contain multiple components are split into bounded-size tiles. Tasks compare
   signatures across components, verify the candidate pairs exactly, and emit only edges that
   connect two components. No candidate is skipped.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.components import (
    EDGE_SCHEMA,
    find_roots,
    with_component,
    with_component_min,
)
from matchlytics.llm.shingles import COORDINATE_DTYPE, TILE, ShingleMatcher
from matchlytics.llm.text import map_text_slices, sanitized_text
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import broadcast_if_small, lookup
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

_CANDIDATES = (
    "bucket long, low long, high long, node long, component long, partners array<long>"
)
_CROWDED_BLOCKS = 4


def cluster_near_duplicates(
    docs: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``kept`` for each row.

    Words are lowercased alphanumeric runs. A text shorter than the shingle size forms a single
    shingle, and a text with no words matches only identical texts; null is treated as empty.
    Rows with the same id and text count as one document and get the same result. Null ids sort
    last, and ties on id are broken by text digest. Empty input returns no rows, and extra columns
    cannot cause name collisions. Texts are never split, so memory use grows with text length.
    """
    labels = materialize_and_cleanup(
        docs.sparkSession, lambda: _label_duplicates(matcher, docs)
    )
    return labels.select("identity.doc_id", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, even if that row is duplicated."""
    labels = materialize_and_cleanup(
        docs.sparkSession, lambda: _label_duplicates(matcher, docs)
    )
    rows = docs.select(F.struct("*").alias("row"), _document_key().alias("identity"))
    deduplicated = top_n_per_group(rows, ["identity"], ["identity"])
    return deduplicated.join(labels.filter("kept"), "identity", "semi").select("row.*")


def _label_duplicates(matcher: ShingleMatcher, docs: DataFrame) -> DataFrame:
    sketch = map_text_slices(matcher.sketch, "struct<signature: binary, load: long>")
    signatures = materialize(
        docs.select(_document_key().alias("identity"), sketch.alias("sketch"))
    )
    signatures = signatures.select("identity", "identity.digest", "sketch.*")
    distinct = top_n_per_group(signatures, ["digest"], ["identity"])
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    members = materialize(_bucket_members(matcher, nodes))
    candidates = materialize(_load_candidates(matcher, docs, nodes, members))
    star_edges, unresolved = _link_via_leaders(matcher, members, candidates)
    edges = star_edges.union(_links_in_tiles(matcher, _tiles(unresolved), candidates))

    canonical = with_component_min(
        nodes.select("node", "digest", "identity"), edges, "identity"
    )
    return signatures.join(canonical.select("digest", "smallest"), "digest").select(
        "identity",
        F.col("smallest.doc_id").alias("class_id"),
        (F.col("identity") == F.col("smallest")).alias("kept"),
    )


def _bucket_members(matcher: ShingleMatcher, nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the minimum node as ``leader``."""
    n_bytes = matcher.band_width * COORDINATE_DTYPE.itemsize
    keys = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(matcher.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * n_bytes + 1, n_bytes)
    )
    keys = keys.select("node", "load", "band", bucket.alias("bucket"))
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    return keys.join(
        broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
    )


def _load_candidates(
    matcher: ShingleMatcher, docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the signatures and shingles of nodes that share a bucket."""
    candidates = materialize(nodes.join(members.select("node").distinct(), "node"))
    candidate_keys = broadcast_if_small(
        candidates.select("identity", "node"), candidates.count()
    )
    texts = docs.select(_document_key().alias("identity"), "text").join(
        candidate_keys, "identity"
    )
    return (
        top_n_per_group(texts.select("node", "text"), ["node"], ["node"])
        .join(candidates.select("node", "signature"), "node")
        .select(
            "node",
            "signature",
            map_text_slices(matcher.bags, "array<long>").alias("shingles"),
        )
    )


def _link_via_leaders(
    matcher: ShingleMatcher, members: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found via bucket leaders and the members of still-unresolved buckets."""
    star_edges = find_roots(_links_to_leaders(matcher, members, candidates))
    n_tiles = math.inf
    for seed in itertools.count():
        labelled = materialize(with_component(members.drop("leader"), star_edges))
        unresolved = materialize(_unresolved_buckets(matcher, labelled))
        oversized = unresolved.filter(F.col("outer") > _CROWDED_BLOCKS)
        prev_n_tiles = n_tiles
        [n_tiles] = oversized.agg(
            F.sum(F.col("outer") * (F.col("outer") + F.col("inner")))
        ).first()
        if not n_tiles or n_tiles > 0.9 * prev_n_tiles:
            return star_edges, labelled.join(unresolved, "bucket")

        pending = labelled.join(oversized.select("bucket"), "bucket")
        leader = F.min_by(
            F.struct("node", "component"), F.xxhash64(F.lit(seed), "bucket", "node")
        )
        followers = (
            lookup(
                pending,
                pending.groupBy("bucket").agg(leader.alias("drawn")),
                ["bucket"],
            )
            .filter(F.col("component") != F.col("drawn.component"))
            .select("node", F.col("drawn.node").alias("leader"))
        )
        star_edges = find_roots(
            star_edges.union(_links_to_leaders(matcher, followers, candidates))
        )


def _links_to_leaders(
    matcher: ShingleMatcher, members: DataFrame, candidates: DataFrame
) -> DataFrame:
    node_shingles = candidates.select("node", "shingles")
    intersection_size = F.size(F.array_intersect("shingles", "other"))
    return (
        members.filter(F.col("node") != F.col("leader"))
        .groupBy("node")
        .agg(F.mode("leader", deterministic=True).alias("root"))
        .join(node_shingles, "node")
        .join(node_shingles.toDF("root", "other"), "root")
        .filter(
            matcher.similar(intersection_size, F.size("shingles") + F.size("other"))
        )
        .select("node", "root")
    )


def _unresolved_buckets(matcher: ShingleMatcher, members: DataFrame) -> DataFrame:
    """Return buckets with multiple components, with block counts for the ``heaviest`` component
    (``inner``) and for all other components (``outer``).
    """
    inner_load = F.max("load")
    outer_blocks = F.ceil((F.sum("load") - inner_load) / matcher.block_load)
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("heaviest"),
            outer_blocks.alias("outer"),
            F.ceil(inner_load / matcher.block_load).alias("inner"),
        )
        .filter(F.col("outer") > 0)
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate members to each block pair to be compared, skipping inner-inner pairs."""
    is_inner = F.col("component") == F.col("heaviest")
    node_hash = F.xxhash64("node")
    outer, inner = F.col("outer"), F.col("inner")
    block = F.when(is_inner, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    max_other_block = F.when(is_inner, outer).otherwise(outer + inner) - 1
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), max_other_block)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE, "band", "block", "node", "component")
    )


def _links_in_tiles(
    matcher: ShingleMatcher, tiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    sketches = repartition_by_keys(
        tiles.join(candidates.select("node", "signature"), "node"), TILE
    )
    pairs = sketches.groupBy(*TILE).applyInArrow(
        lambda tile: matcher.plausible(tile), _CANDIDATES
    )
    shingled = repartition_by_keys(
        pairs.join(candidates.select("node", "shingles"), "node"), TILE
    )
    return shingled.groupBy(*TILE).applyInArrow(
        lambda tile: matcher.confirmed(tile), EDGE_SCHEMA
    )


def _document_key() -> Column:
    """Build the key that identifies a document. The smallest key in each cluster is kept."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.md5(sanitized_text())).alias("digest"),
    )
