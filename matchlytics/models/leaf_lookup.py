"""Vectorised tree ensemble scoring without traversal (QuickScorer; Lucchese et al., 2015).

Each tree's leaves map to the bits of a bitmask, from left to right. A split that would send a row
right eliminates the leaves of its left subtree, and the exit leaf is the first one remaining. The
leaves a feature eliminates depend only on how many of its thresholds the value exceeds, so the
masks are precomputed in a lookup table indexed by that count.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LEAVES = 64
# Score rows in chunks of about this many leaf lookups, so each chunk fits in the CPU cache.
_SLICE_LEAVES = 50_000

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_SPLIT = np.dtype(
    [("tree", "u4"), ("place", "u2"), ("threshold", "f8"), ("left", "u8")]
)


@dataclass(frozen=True, eq=False)
class LeafLookup:
    """Flattened ensembles: the ``splits`` of all trees, each tree's weighted leaf values
    (``steps``), and the index of each ensemble's first tree (``firsts``).
    """

    splits: np.ndarray
    steps: np.ndarray
    firsts: list[int]

    def margins(self, inputs: Sequence[Column], names: Sequence[str]) -> Column:
        """Return the margins as a struct with fields ``names``. Inputs must not be null or NaN."""

        def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            thresholds, tables = zip(*map(self._table, feature_indices))
            chunk_size = max(1, _SLICE_LEAVES // len(self.steps))
            for batch in batches:
                bin_indices = np.array(
                    list(map(np.searchsorted, thresholds, batch.to_numpy().T))
                )
                chunks = np.split(
                    bin_indices, range(chunk_size, len(batch), chunk_size), axis=1
                )
                batch_margins = np.vstack(
                    [self._summed(tables, chunk) for chunk in chunks]
                )
                yield pd.DataFrame(batch_margins, columns=names)

        feature_indices = range(len(inputs))
        score_udf = F.pandas_udf(
            score_batches, ", ".join(f"{name} double" for name in names)
        )
        # Stop the optimiser from duplicating the UDF call in every expression that reads a margin.
        return score_udf.asNondeterministic()(F.struct(*inputs))

    def _table(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's sorted thresholds and its eliminated-leaf masks by bin and tree."""
        splits, (n_trees, n_leaves) = (
            self.splits[self.splits["place"] == place],
            self.steps.shape,
        )
        thresholds, ranks = np.unique(splits["threshold"], return_inverse=True)
        table = np.zeros(
            (len(thresholds) + 1, n_trees), np.min_scalar_type(2**n_leaves - 1)
        )
        np.bitwise_or.at(
            table, (ranks + 1, splits["tree"]), splits["left"].astype(table.dtype)
        )
        return thresholds, np.bitwise_or.accumulate(table)

    def _summed(
        self, tables: Sequence[np.ndarray], bin_indices: np.ndarray
    ) -> np.ndarray:
        """Compute margins from ``bin_indices``, the number of thresholds each value exceeds."""
        eliminated = tables[0].take(bin_indices[0], axis=0)
        for table, feature_bins in zip(tables[1:], bin_indices[1:]):
            eliminated |= table.take(feature_bins, axis=0)
        exit_leaves = np.bitwise_count(eliminated & ~(eliminated + 1))
        size = self.steps.size
        tree_offsets = np.arange(
            0, size, self.steps.shape[1], dtype=np.min_scalar_type(size)
        )
        return np.add.reduceat(
            self.steps.take(exit_leaves + tree_offsets), self.firsts, axis=1
        )


def leaf_lookup(ensembles: Sequence[GBTClassificationModel]) -> LeafLookup | None:
    """Build the ensembles' lookup, or return None if a tree has too many leaves for a bitmask.

    MLlib's debug string lists nodes in preorder: node, left subtree, right subtree.
    """
    splits, trees, ensemble_offsets = [], [], []

    def visit(nodes: Iterator[tuple[str, str, str]], weight: float) -> None:
        (feature, threshold, value), leaves = next(nodes), trees[-1]
        if value:
            leaves.append(weight * float(value))
            return
        start = len(leaves)
        visit(nodes, weight)
        splits.append(
            (
                len(trees) - 1,
                int(feature),
                float(threshold),
                2 ** len(leaves) - 2**start,
            )
        )
        visit(nodes, weight)

    for ensemble in ensembles:
        ensemble_offsets.append(len(trees))
        nodes = iter(_NODE.findall(ensemble.toDebugString))
        for weight in ensemble.treeWeights:
            trees.append([])
            visit(nodes, weight)
    if (max_leaves := max(map(len, trees))) > _MAX_LEAVES:
        return None
    leaf_values = np.array(
        [leaves + [0.0] * (max_leaves - len(leaves)) for leaves in trees]
    )
    return LeafLookup(np.array(splits, _SPLIT), leaf_values, ensemble_offsets)
