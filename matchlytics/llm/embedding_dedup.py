"""Near-duplicate detection for embeddings, using exact tiled comparison in PCA order.

Unit vectors are rotated so that the highest-variance directions come first. A pair's cosine
similarity is then accumulated a few dimensions at a time. By Cauchy-Schwarz the remaining
dimensions add at most the product of the two suffix norms, so a pair is pruned as soon as its
upper bound falls below the threshold. The search is exact: every link (matching pair) is found.

Vectors are range-partitioned along the first component into equal-sized blocks, rotated once, and
stored as packed single-precision panels. Only blocks close enough to contain a link are paired in
a tile. A tile emits link counts, a spanning forest, and the few borderline pairs within rounding
error of the threshold, which are verified against the original vectors. The number of tiles grows
quadratically with the input size for isotropic vectors, and more slowly the more they are spread
along the first component.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets, flat, lists, roots
from matchlytics.llm.components import with_component_min
from matchlytics.llm.vectors import (
    validate_embeddings,
    draw,
    inner_products,
    to_matrix,
    rescale_rows,
    split_by_dimension,
    l2_normalize,
)
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import salted_lookup
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

_PANEL_SCHEMA = "block long, first long, last long, node array<long>, copies array<long>, rotated binary"
# A null ``n_links`` marks a borderline pair that still needs verification.
_LINK_COUNT_SCHEMA = "node long, root long, n_links long"
_BINS = 2048
_PANEL_ROWS = 512
_STEPS = 4
_SAMPLE_VALUES = 2_000_000
_BLOCK_VALUES = 8 << 20


def cluster_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, *, block_rows: int | None = None
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. Rows are linked if
    their vectors have the same dimension and a cosine similarity of at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the minimum id in its component,
    and ``kept`` flags the row with that id.

    A task holds two blocks of about ``block_rows`` vectors: by default 32 MB each, or less if that
    would leave cores idle. The PCA rotation is fitted on a sample of two million values. Block size
    and sampling affect only performance.

    A vector rejected by ``validate_embeddings`` has no links. Identical vectors are deduplicated
    before comparison and link with each other, so a duplicated row links with its duplicates. Null
    ids sort last. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    return materialize_and_cleanup(
        embeddings.sparkSession, lambda: _classes(embeddings, threshold, block_rows)
    )


def _classes(
    embeddings: DataFrame, threshold: float, block_rows: int | None
) -> DataFrame:
    checked_df = validate_embeddings(embeddings)
    valid_df = checked_df.dropna(subset="vector")
    nodes = materialize(
        valid_df.groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"node": F.monotonically_increasing_id(), "digest": _digest()})
    )
    link_count_dfs = [
        _count_links(dim_nodes, dim, threshold, block_rows)
        for dim, dim_nodes in split_by_dimension(nodes).items()
    ]
    empty_df = embeddings.sparkSession.createDataFrame([], _LINK_COUNT_SCHEMA)
    link_counts = reduce(DataFrame.union, link_count_dfs or [empty_df])

    link_totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_min(
        nodes.drop("vector"), link_counts.select("node", "root"), "first_id"
    )
    components = materialize(components.join(link_totals, "node", "left"))
    clustered_df = salted_lookup(
        valid_df.select("vec_id", _digest().alias("digest")),
        components,
        ["digest"],
        uses="copies",
        scatter=["vec_id"],
        at_most=components.count(),
    )
    component_id = F.coalesce("smallest", "vec_id")
    return clustered_df.unionByName(
        checked_df.filter("vector IS NULL"), allowMissingColumns=True
    ).select(
        "vec_id",
        F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _digest() -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )


def _count_links(
    nodes: DataFrame, dimension: int, threshold: float, block_rows: int | None
) -> DataFrame:
    """Count the links between nodes of one dimension.

    Returns materialized ``_LINK_COUNT_SCHEMA`` rows with all borderline pairs resolved.
    """
    if not block_rows:
        n_blocks = math.isqrt(4 * nodes.sparkSession.sparkContext.defaultParallelism)
        block_rows = max(
            _PANEL_ROWS, min(_BLOCK_VALUES // dimension, nodes.count() // n_blocks + 1)
        )
    axes = _principal_axes(nodes, dimension)
    blocks = repartition_by_keys(
        _assign_blocks(nodes, axes[:, 0], threshold, block_rows), ["block"]
    )
    panels = blocks.groupBy("block").applyInArrow(
        lambda block: _pack_block(block, axes), _PANEL_SCHEMA
    )
    tiles = (
        materialize(panels)
        .withColumn("other", F.explode(F.sequence("first", "last")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    tiles = repartition_by_keys(tiles, ["low", "high"]).groupBy("low", "high")
    link_counts = materialize(
        tiles.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), _LINK_COUNT_SCHEMA
        )
    )
    borderline_pairs = materialize(link_counts.filter("n_links IS NULL"))
    if borderline_pairs.isEmpty():
        return link_counts
    return link_counts.dropna().union(
        materialize(_verify_borderline_pairs(borderline_pairs, nodes, threshold))
    )


def _principal_axes(nodes: DataFrame, dimension: int) -> np.ndarray:
    """Return the orthonormal PCA basis as columns, in descending order of variance."""
    sample_size = max(1, _SAMPLE_VALUES // dimension)
    sample = l2_normalize(
        to_matrix(
            draw(nodes.select("vector"), F.col("vector"), nodes.count(), sample_size)[0]
        )
    )
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1].copy()


def _assign_blocks(
    nodes: DataFrame, axis: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Add each vector's ``block``, and the ``first`` and ``last`` block that it could link with.

    A histogram along the axis gives each bin a range of row positions. Its vectors are distributed
    over that range by hash, so even a heavily skewed bin is split into blocks.
    """

    @F.arrow_udf("long")
    def assign_bin(vectors: pa.Array) -> pa.Array:
        position = (l2_normalize(to_matrix(vectors)) @ axis + 1) / 2
        return pa.array((position * _BINS).astype(np.int64).clip(0, _BINS - 1))

    binned_df = nodes.select(
        "node", "copies", "vector", assign_bin("vector").alias("bin")
    )
    histogram = binned_df.groupBy("bin").count().toArrow()
    bins = histogram["bin"].to_numpy()
    offsets = sizes_to_offsets(
        np.bincount(bins, histogram["count"], _BINS).astype(np.int64)
    )
    bin_radius = math.ceil(math.sqrt(2 - 2 * threshold) / 2 * _BINS) + 1
    bin_lookup = pa.table(
        {
            "bin": bins,
            "start": offsets[bins],
            "size": histogram["count"],
            "first": offsets[np.maximum(bins - bin_radius, 0)] // block_rows,
            "last": (offsets[np.minimum(bins + bin_radius + 1, _BINS)] - 1)
            // block_rows,
        }
    )
    block = F.expr(f"(start + pmod(xxhash64(node), size)) div {block_rows}")
    joined_df = binned_df.join(
        F.broadcast(nodes.sparkSession.createDataFrame(bin_lookup)), "bin", "left"
    )
    return joined_df.select(
        block.alias("block"), "first", "last", "node", "copies", "vector"
    )


def _pack_block(block: pa.Table, axes: np.ndarray) -> pa.Table:
    """Normalize and rotate a block's vectors, and pack them into ``_PANEL_SCHEMA`` rows."""
    offsets = np.append(np.arange(0, len(block), _PANEL_ROWS), len(block))
    panels = (
        block["vector"][start:stop] for start, stop in itertools.pairwise(offsets)
    )
    rotated = [
        (l2_normalize(to_matrix(panel)) @ axes).astype(np.float32).tobytes()
        for panel in panels
    ]
    block_metadata = (
        block["block"][0].as_py(),
        np.min(block["first"]),
        np.max(block["last"]),
    )
    return pa.table(
        {
            name: [value] * len(rotated)
            for name, value in zip(["block", "first", "last"], block_metadata)
        }
        | {name: lists(block[name].to_numpy(), offsets) for name in ("node", "copies")}
        | {"rotated": rotated}
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and root within the tile, plus borderline pairs."""
    node_ids = flat(tile["node"])
    copies = flat(tile["copies"])
    block_ids = tile["block"].to_pylist()
    panels = [
        _Panel(packed.as_buffer(), len(ids))
        for packed, ids in zip(tile["rotated"], tile["node"])
    ]
    offsets = sizes_to_offsets([*map(len, tile["node"])])
    is_diagonal = tile["low"][0] == tile["high"][0]
    n_links = np.zeros(len(node_ids), np.int64)
    root_idx = np.arange(len(node_ids))
    borderline_pairs = [np.zeros((2, 0), np.int64)]
    for left, right in itertools.combinations_with_replacement(range(len(panels)), 2):
        if block_ids[left] == block_ids[right] and not is_diagonal:
            continue
        i, j, is_confirmed = panels[left].close_pairs(panels[right], threshold)
        pairs = np.stack([offsets[left] + i, offsets[right] + j])
        in_upper_triangle = pairs[0] < pairs[1]
        if not is_confirmed.all():
            borderline_pairs.append(
                node_ids[pairs[:, in_upper_triangle & ~is_confirmed]]
            )
        a, b = pairs[:, in_upper_triangle & is_confirmed]
        if len(a):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            root_idx = roots(len(node_ids), root_idx[a], root_idx[b])[root_idx]
    link_counts = pa.table(
        {"node": node_ids, "root": node_ids[root_idx], "n_links": n_links}
    ).filter(n_links > 0)
    borderline_table = pa.table(
        list(np.concatenate(borderline_pairs, axis=1)), ["node", "root"]
    )
    return pa.concat_tables([link_counts, borderline_table], promote_options="default")


def _verify_borderline_pairs(
    borderline_pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Recheck borderline pairs in double precision and return link counts for those that match."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        a = rescale_rows(to_matrix(left))
        b = rescale_rows(to_matrix(right))
        row_idx = np.arange(len(left))
        ab, aa, bb = (
            inner_products(x, row_idx, y, row_idx) for x, y in [(a, b), (a, a), (b, b)]
        )
        return pa.array(ab / np.sqrt(aa * bb))

    vectors_df = nodes.select("node", "copies", "vector")
    return (
        borderline_pairs.join(vectors_df, "node")
        .join(vectors_df.toDF("root", "root_copies", "root_vector"), "root")
        .filter(cosine_similarity("vector", "root_vector") >= threshold)
        .selectExpr("stack(2, node, root, root_copies, root, root, copies)")
    )


class _Panel:
    """Unit vectors in PCA order, split into a few dimension ranges with a suffix norm for each."""

    def __init__(self, packed: pa.Buffer, size: int) -> None:
        rotated = np.frombuffer(packed, np.float32).reshape(size, -1)
        boundaries = np.unique(np.linspace(0, rotated.shape[1], _STEPS + 1).astype(int))
        self._steps = [
            (rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1))
            for start, stop in itertools.pairwise(boundaries)
        ]
        # Four times the worst-case single-precision rounding error for this many dimensions.
        self._rounding = (rotated.shape[1] + 16) * 2.0**-22

    def close_pairs(self, other: "_Panel", threshold: float) -> tuple[np.ndarray, ...]:
        """Return the row indices of candidate pairs in both panels, and a mask of confirmed links.

        Uses dense matrix multiplication until most pairs are pruned, then evaluates only the
        remaining candidates.
        """
        cutoff = threshold - self._rounding
        steps = zip(self._steps, other._steps)
        partial_dot = 0
        for (left, left_suffix), (right, right_suffix) in steps:
            partial_dot += left @ right.T
            is_candidate = partial_dot + np.outer(left_suffix, right_suffix) >= cutoff
            if np.count_nonzero(is_candidate) * 32 < is_candidate.size:
                break

        candidates = np.flatnonzero(is_candidate)
        (i, j), partial_dot = (
            np.divmod(candidates, is_candidate.shape[1]),
            partial_dot.ravel()[candidates],
        )
        for (left, left_suffix), (right, right_suffix) in steps:
            partial_dot += np.einsum("ij,ij->i", left[i], right[j])
            is_candidate = partial_dot + left_suffix[i] * right_suffix[j] >= cutoff
            i = i[is_candidate]
            j = j[is_candidate]
            partial_dot = partial_dot[is_candidate]
        return i, j, partial_dot >= threshold + self._rounding
