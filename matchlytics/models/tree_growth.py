"""Histogram-based training of several gradient-boosted tree ensembles at once.

A *cell* aggregates the matches that share a bin in every feature, with one weight per result.
Cells are distributed across partitions as cached blocks of arrays. Each tree level in a boosting
round takes one aggregation of weight and gradient per leaf and bin, whose size does not depend on
the number of cells. Only the lower-weight child of a split is aggregated; its sibling is derived by
histogram subtraction. If all cells fit in one task, each ensemble is trained in its own task.

Cells that differ only in the first feature form a *run*, and the other features are stored, tested
and aggregated once per run. Leaves are assigned by bitmask lookup rather than tree traversal.

Gradients are quantized so that their sums are exact, which makes the trees independent of the
execution mode, row order and partitioning. Each weight and gradient pair is packed into one complex
number, so a single pass sums both.
"""

import gc
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from matchlytics.schemas import FEATURES, OUTCOMES
from matchlytics.session import max_solver_rows

# Sized so that a block's arrays fit in the CPU cache and a task justifies its startup overhead.
_BLOCK_CELLS = 60_000
_TASK_CELLS = 250_000
# Blocks are read once per tree level, so they are cached uncompressed.
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER
# Applying the last few trees during aggregation is cheaper than caching new odds every round.
_CACHE_EVERY = 5
# Recompute the odds from the original blocks at this round interval to keep the lineage short.
_REBUILD_EVERY = 50
# Maximum number of partial histograms merged by a single reducer.
_FAN_IN = 16
# Minimum split gain; anything smaller is floating-point error.
_LEAST_GAIN = 1e-15
_MASK_BITS = 64

# (leaf index, split candidate index, gain). The left child keeps the parent's index, and the right
# child gets the next unused one.
Split = tuple[int, int, float]
# The splits in order, and each leaf's weight and gradient totals.
Tree = tuple[list[Split], list[complex]]
BoostingRound = dict[int, Tree]
# Maps each target to its tree's splits so far and the leaves that need histograms.
HistogramRequests = dict[int, tuple[list[Split], list[int]]]
# For each group of ``_MASK_BITS`` leaves, a bitmask of the reachable leaves per feature and bin.
Masks = list[list[np.ndarray]]
# Per tree, the masks of all its leaves and each leaf's odds multiplier.
Steps = list[tuple[Masks, np.ndarray]]


class Cells(NamedTuple):
    """Each cell's first-feature bin and run index, and each run's bins for the other features."""

    first: np.ndarray
    run: np.ndarray
    others: np.ndarray

    def widened(self) -> "Cells":
        """Cast the arrays to NumPy's index dtype to avoid a conversion on every lookup."""
        return Cells(*(array.astype(np.intp) for array in self))

    def bits(self, feature_masks: list[np.ndarray]) -> np.ndarray:
        """Return the bit of the leaf that matches all of each cell's bins, or 0 if none does."""
        run_bits = reduce(
            np.bitwise_and, map(np.ndarray.take, feature_masks[1:], self.others)
        )
        return feature_masks[0].take(self.first) & run_bits.take(self.run)

    def within(self, masks: Masks) -> np.ndarray:
        """Return the indices of the cells that fall in any of the masked leaves."""
        return np.flatnonzero(reduce(np.bitwise_or, map(self.bits, masks)) != 0)

    def leaves(self, masks: Masks) -> np.ndarray:
        """Return the index of each cell's leaf among the masked leaves."""
        bits = self.bits(masks[0])
        index = np.bitwise_count(bits - 1).astype(np.intp)
        return (
            np.where(bits, index, _MASK_BITS + self.leaves(masks[1:]))
            if masks[1:]
            else index
        )

    def odds_after(self, steps: Steps, odds: np.ndarray) -> np.ndarray:
        """Return the cells' odds after applying the trees in ``steps``."""
        for masks, factors in steps:
            odds = odds * factors.take(self.leaves(masks))
        return odds


# The cells, the per-result weights followed by their sum, and the odds against each target that
# has trees.
Block = tuple[tuple[np.ndarray, ...], np.ndarray, dict[int, np.ndarray]]


class EnsembleSpec(NamedTuple):
    """The result that an ensemble predicts, its maximum tree depth and its minimum leaf weight."""

    result: int
    depth: int
    least_weight: float


@dataclass(frozen=True)
class GrowthConfig:
    """Tree training configuration. Split candidate ``i`` sends the bins in ``[low[i], high[i])`` of
    ``feature[i]`` to the left child.
    """

    n_bins: list[int]
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    targets: list[EnsembleSpec]
    tree_weights: list[float]
    total_weight: float

    def masks(self, splits: Sequence[Split], leaves: Sequence[int]) -> Masks:
        """Build the bitmask lookup tables that assign cells to the given leaves of a tree."""
        offsets = np.cumsum([0, *self.n_bins]).tolist()
        allowed = np.ones((len(splits) + 1, offsets[-1]), bool)
        for right, (leaf, candidate, _) in enumerate(splits, 1):
            start, end = offsets[self.feature.item(candidate) :][:2]
            low = start + self.low.item(candidate)
            high = start + self.high.item(candidate)
            allowed[right] = allowed[leaf]
            allowed[right, low:high] = allowed[leaf, start:low] = allowed[
                leaf, high:end
            ] = False
        masks = []
        for group_start in range(0, len(leaves), _MASK_BITS):
            group = allowed[leaves[group_start : group_start + _MASK_BITS]]
            shifts = np.arange(
                len(group), dtype=np.min_scalar_type(2 ** len(group) - 1)
            )
            bits = np.bitwise_or.reduce(group << shifts[:, None])
            masks.append([bits[start:end] for start, end in zip(offsets, offsets[1:])])
        return masks

    def steps(self, rounds: Sequence[BoostingRound], first: int, target: int) -> Steps:
        """Convert a target's trees to masks and odds multipliers; ``rounds`` start at ``first``."""
        steps = []
        for trees, tree_weight in zip(rounds, self.tree_weights[first:]):
            splits, totals = trees[target]
            factors = np.array(
                [math.exp(-2 * tree_weight * t.imag / t.real) for t in totals]
            )
            steps.append((self.masks(splits, range(len(totals))), factors))
        return steps

    def advance(
        self, rounds: Sequence[BoostingRound], first: int, blocks: Iterable[Block]
    ) -> Iterator[Block]:
        """Yield the blocks with odds updated by ``rounds``, which start at round ``first``."""
        steps = {target: self.steps(rounds, first, target) for target in rounds[0]}
        for block in blocks:
            cells = Cells(*block[0]).widened()
            odds = {t: cells.odds_after(steps[t], _odds(block, t)) for t in steps}
            yield *block[:2], odds

    def histograms(
        self,
        rounds: Sequence[BoostingRound],
        first: int,
        requests: HistogramRequests,
        blocks: Iterable[Block],
    ) -> np.ndarray:
        """Compute one histogram row per requested leaf, with all features' bins concatenated.

        ``rounds`` start at round ``first`` and have not yet been applied to the blocks' odds. The
        loss matches MLlib's, whose first tree fits labels of -1 and 1, i.e. half the gradient.
        """
        quantizer = 1.5 * 2 ** math.ceil(
            math.log2(4 * len(self.n_bins) * self.total_weight)
        )
        scale = 4 if first or rounds else 2
        steps = {target: self.steps(rounds, first, target) for target in requests}
        masks = {
            target: self.masks(*request)
            for target, request in requests.items()
            if request[0]
        }
        sums = {
            target: [np.zeros((len(leaves), size), complex) for size in self.n_bins]
            for target, (_, leaves) in requests.items()
        }
        for block in blocks:
            all_cells = Cells(*block[0]).widened()
            weights = block[1]
            for target in requests:
                cells, leaf_ids, odds = all_cells, None, _odds(block, target)
                positives, weight = weights[self.targets[target].result], weights[-1]
                if target in masks:
                    idx = all_cells.within(masks[target])
                    cells = Cells(
                        all_cells.first.take(idx),
                        all_cells.run.take(idx),
                        all_cells.others,
                    )
                    positives, weight, odds = (
                        arr.take(idx) for arr in (positives, weight, odds)
                    )
                    leaf_ids = cells.leaves(masks[target])
                odds = cells.odds_after(steps[target], odds)
                stats = weight.astype(complex)
                stats.imag = (
                    scale * (positives - weight / (1 + odds)) + quantizer - quantizer
                )
                _accumulate_histograms(sums[target], leaf_ids, cells, stats)
        return np.vstack([np.hstack(hists) for hists in sums.values()])

    def best_cuts(self, histogram: np.ndarray, min_leaf_weight: float) -> Tree:
        """Return the best split of each splittable leaf, and all leaf totals after those splits."""
        cumulative = np.pad(histogram.cumsum(axis=1), [(0, 0), (1, 0)])
        start = np.cumsum([0, *self.n_bins])[self.feature]
        parent = cumulative[:, [self.n_bins[0]]]
        left = cumulative[:, start + self.high] - cumulative[:, start + self.low]
        right = parent - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left.real - right.imag / right.real
            gains = left.real * right.real * (mean_diff / parent.real) ** 2
        gains[np.minimum(left.real, right.real) < min_leaf_weight] = 0

        splits, totals = [], parent.ravel().tolist()
        for leaf in np.flatnonzero(gains.max(axis=1, initial=0) > _LEAST_GAIN).tolist():
            best = int(gains[leaf].argmax())
            splits.append((leaf, best, float(gains[leaf, best])))
            totals[leaf] = complex(left[leaf, best])
            totals.append(complex(right[leaf, best]))
        return splits, totals

    def next_round(
        self,
        targets: Sequence[int],
        aggregate: Callable[[HistogramRequests], np.ndarray],
    ) -> BoostingRound:
        """Grow one tree per target. ``aggregate`` computes ``histograms`` over all blocks."""
        requests = {target: ([], [0]) for target in targets}
        hists_by_target = {
            target: [root] for target, root in zip(targets, aggregate(requests))
        }
        trees, level = {}, 0
        while requests:
            active, requests, level = requests, {}, level + 1
            for target, (prior_splits, _) in active.items():
                _, max_depth, min_leaf_weight = self.targets[target]
                splits, totals = self.best_cuts(
                    np.array(hists_by_target[target]), min_leaf_weight
                )
                trees[target] = prior_splits + splits, totals
                smaller = [
                    left if totals[left].real <= totals[right].real else right
                    for right, (left, _, _) in enumerate(splits, len(prior_splits) + 1)
                ]
                if splits and level < max_depth:
                    requests[target] = prior_splits + splits, smaller
            child_hists = iter(aggregate(requests) if requests else ())
            for target, (splits, smaller) in requests.items():
                hists = hists_by_target[target]
                for (left, _, _), leaf, hist in zip(
                    splits[-len(smaller) :], smaller, child_hists
                ):
                    hists.append(hists[left] - hist if leaf == left else hist)
                    hists[left] = hists[left] - hists[-1]
        return trees


def _odds(block: Block, target: int) -> np.ndarray:
    _, weights, odds = block
    return odds[target] if odds else np.ones(weights.shape[1])


def _accumulate_histograms(
    hists: list, leaf_ids: np.ndarray | None, cells: Cells, stats: np.ndarray
) -> None:
    """Add ``stats`` to each feature's leaf-by-bin histogram, in row 0 if ``leaf_ids`` is None."""

    def scatter_add(
        hist: np.ndarray, rows: np.ndarray | None, bins: np.ndarray, values
    ) -> None:
        np.add.at(
            hist.ravel(), bins if rows is None else rows * hist.shape[1] + bins, values
        )

    scatter_add(hists[0], leaf_ids, cells.first, stats)
    is_start = np.ones(len(stats), bool)
    is_start[1:] = cells.run[1:] != cells.run[:-1]
    if leaf_ids is not None:
        is_start[1:] |= leaf_ids[1:] != leaf_ids[:-1]
    starts = np.flatnonzero(is_start)
    rows = None if leaf_ids is None else leaf_ids.take(starts)
    runs = cells.run.take(starts)
    totals = np.add.reduceat(stats, starts)
    for hist, bins in zip(hists[1:], cells.others):
        scatter_add(hist, rows, bins.take(runs), totals)


def grow_trees(cells: DataFrame, growth: GrowthConfig) -> list[list[Tree]]:
    """Train each target's trees on materialized cells (a bin per feature, a weight per result)."""
    spark = cells.sparkSession
    n_cells = cells.count()
    targets = range(len(growth.targets))
    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_cells / _TASK_CELLS)
    )
    blocks = _pack_blocks(cells, n_partitions, growth.n_bins)
    if n_cells > max_solver_rows(spark):
        return _grow_across_tasks(growth, blocks)
    replicated = blocks.flatMap(lambda block: [(target, block) for target in targets])
    by_target = replicated.partitionBy(len(targets), int).values()
    return by_target.mapPartitionsWithIndex(partial(_grow_in_task, growth)).collect()


def _pack_blocks(cells: DataFrame, n_partitions: int, n_bins: list[int]) -> RDD:
    def unpack(rows: Iterable) -> Iterator[Block]:
        buffer, n_cells = [], 0
        for (packed,) in rows:
            buffer.append(
                np.frombuffer(packed).reshape(len(FEATURES) + len(OUTCOMES), -1)
            )
            n_cells += buffer[-1].shape[1]
            if n_cells >= _BLOCK_CELLS:
                yield _block(buffer, n_bins)
                buffer, n_cells = [], 0
        if buffer:
            yield _block(buffer, n_bins)

    def pack(batches: Iterator) -> Iterator:
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns], float)
            yield batch.from_pydict({"packed": [values.tobytes()]})

    first, *others = FEATURES
    partitioned = cells.repartition(n_partitions, *others).sortWithinPartitions(
        *others, first
    )
    return partitioned.mapInArrow(pack, "packed binary").rdd.mapPartitions(unpack)


def _block(chunks: list[np.ndarray], n_bins: list[int]) -> Block:
    bins, weights = np.split(np.hstack(chunks), [len(FEATURES)])
    bins = bins.astype(np.min_scalar_type(max(n_bins)))
    is_new_run = np.append(True, (bins[1:, 1:] != bins[1:, :-1]).any(axis=0))
    run = is_new_run.cumsum() - 1
    cells = (
        bins[0],
        run.astype(np.min_scalar_type(run[-1])),
        bins[1:].compress(is_new_run, axis=1),
    )
    weights = np.vstack([weights, weights.sum(axis=0)])
    counts = weights.astype(np.min_scalar_type(int(weights.max())))
    return cells, counts if (counts == weights).all() else weights, {}


def _grow_in_task(
    growth: GrowthConfig, target: int, blocks: Iterable[Block]
) -> list[list[Tree]]:
    blocks, rounds = list(blocks), []
    for round_no in range(len(growth.tree_weights)):
        aggregate = partial(growth.histograms, [], round_no, blocks=blocks)
        rounds.append(growth.next_round([target], aggregate))
        blocks = list(growth.advance(rounds[round_no:], round_no, blocks))
    return [[trees[target] for trees in rounds]]


def _grow_across_tasks(growth: GrowthConfig, blocks: RDD) -> list[list[Tree]]:
    def aggregate(requests: HistogramRequests) -> np.ndarray:
        hist_fn = partial(_histograms, pickled, rounds[n_applied:], n_applied, requests)
        return _sum_histograms(cached[-1], hist_fn).reshape(-1, sum(growth.n_bins))

    # Serialize once: the code is shipped with every level's tasks, and pickling it is slow.
    pickled = cloudpickle.dumps(growth)
    cached, rounds, n_applied = [blocks.persist(_CACHED)], [], 0
    targets = range(len(growth.targets))
    try:
        for round_no in range(len(growth.tree_weights)):
            if round_no and not (round_no % _CACHE_EVERY and round_no % _REBUILD_EVERY):
                source, first = (
                    (cached[-1], n_applied)
                    if round_no % _REBUILD_EVERY
                    else (blocks, 0)
                )
                updated = source.mapPartitions(
                    partial(growth.advance, rounds[first:], first)
                )
                cached.append(updated.persist(_CACHED))
                n_applied = round_no
            rounds.append(growth.next_round(targets, aggregate))
            if len(cached) > 2:
                cached.pop(1).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return [[trees[target] for trees in rounds] for target in targets]


def _histograms(
    growth: bytes,
    rounds: list[BoostingRound],
    first: int,
    requests: HistogramRequests,
    blocks: Iterable[Block],
) -> np.ndarray:
    """Compute one partition's ``histograms`` from a pickled ``GrowthConfig``.

    A Python worker runs garbage collection after every task, and scanning all imported modules
    takes longer than aggregating a level. A new worker's objects are frozen once to avoid that.
    """
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    return cloudpickle.loads(growth).histograms(rounds, first, requests, blocks)


def _sum_histograms(
    blocks: RDD, hist_fn: Callable[[Iterable[Block]], np.ndarray]
) -> np.ndarray:
    """Sum the partitions' histograms into a flat array, with a tree reduction if there are many."""
    partials = blocks.mapPartitionsWithIndex(
        lambda i, part: [(i, _compress_histograms(hist_fn(part)))]
    )
    while (n_partitions := partials.getNumPartitions()) > _FAN_IN:
        groups = partials.map(lambda kv: (kv[0] // _FAN_IN, kv[1]))
        groups = groups.groupByKey(math.ceil(n_partitions / _FAN_IN), int)
        partials = groups.mapValues(
            lambda group: _compress_histograms(sum(map(_decompress_histograms, group)))
        )
    return sum(_decompress_histograms(packed) for _, packed in partials.collect())


def _compress_histograms(hists: np.ndarray) -> bytes:
    """Byte-shuffle and compress, grouping the trailing zeros of counts and quantized gradients."""
    return zlib.compress(hists.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _decompress_histograms(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8)
    return byte_planes.reshape(np.dtype(complex).itemsize, -1).T.ravel().view(complex)
