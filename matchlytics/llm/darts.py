"""DartMinHash signatures of weighted sets (Christiani, 2020).

For every possible element, a hash-seeded Poisson process generates points ("darts") in a
weight-rank plane. A dart hits a set if it falls below that element's weight in the set. Each dart
is assigned to one signature coordinate, and each coordinate keeps its minimum-rank dart. Two sets
agree in a coordinate with probability equal to their weighted Jaccard similarity.

Only darts up to a rank limit are generated, so a signature of ``k`` coordinates costs about
``k log k`` darts plus one pass over the elements, rather than ``k`` hashes per element.
"""

import math

import numpy as np

from matchlytics.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    concat_ranges,
    segment_sums,
    mix64,
)

_SETS_PER_BATCH = 32

# Inverse CDF lookup table for Poisson(1), indexed by 16 random bits.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Compute a signature of 64-bit dart fingerprints for each weighted set.

    ``offsets`` delimits the sets in ``elements``, and ``weights`` must be positive. An empty set
    gets an all-zero signature. A set with an unfilled coordinate is retried with twice the darts.
    """
    norms = segment_sums(weights, offsets)
    sizes = np.diff(offsets)
    signatures = np.zeros((len(sizes), n_coordinates), np.uint64)
    pending = np.flatnonzero(sizes)
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(pending):
        to_retry = []
        for batch in np.array_split(pending, math.ceil(len(pending) / _SETS_PER_BATCH)):
            indices, (set_idx, _) = concat_ranges(
                offsets[batch], sizes[batch]
            ), expand_runs(sizes[batch])
            element_idx, rank, tag = _generate_darts(
                elements[indices], weights[indices], (n_darts / norms[batch])[set_idx]
            )
            min_ranks = np.full((len(batch), n_coordinates), np.inf)
            np.minimum.at(
                min_ranks.ravel(),
                set_idx[element_idx] * n_coordinates + tag % n_coordinates,
                rank,
            )
            signatures[batch] = mix64(min_ranks.view(np.uint64))
            to_retry.append(batch[np.isinf(min_ranks).any(axis=1)])
        pending = np.concatenate(to_retry)
        n_darts = 2 * n_darts
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the darts below each element's weight and rank limit.

    Returns the element index, rank and random tag of each dart.

    Region ``r`` spans the weights from ``2^r - 1`` to ``2^(r + 1) - 1``. It is split along the rank
    axis into cells of area 1, so each cell holds a Poisson(1) number of darts.
    """
    element_idx, level = expand_runs(np.ceil(np.log2(weights + 1)).astype(np.int64))
    width = np.exp2(level)
    region_seeds = mix64(elements[element_idx] + level.view(np.uint64) * GOLDEN_GAMMA)
    covered_fraction = (weights[element_idx] + 1 - width) / width

    region, cell = expand_runs(
        np.ceil(rank_limits[element_idx] * width).astype(np.int64)
    )
    cell_seeds = mix64(region_seeds[region] + cell.view(np.uint64))
    cell_idx, dart_idx = expand_runs(_POISSON[cell_seeds.astype(np.uint16)])
    random_bits = mix64(cell_seeds[cell_idx] + dart_idx.view(np.uint64))

    region = region[cell_idx]
    rank = (cell[cell_idx] + (random_bits >> np.uint64(32)) / 2**32) / width[region]
    weight_fraction = (random_bits >> np.uint64(16)).astype(np.uint16) / 2**16
    hits = np.flatnonzero(
        (rank < rank_limits[element_idx][region])
        & (weight_fraction < covered_fraction[region])
    )
    return element_idx[region[hits]], rank[hits], random_bits[hits].astype(np.uint16)
