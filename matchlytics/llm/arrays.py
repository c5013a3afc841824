"""Array helpers for the code that runs inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of consecutive runs of these sizes: its run, and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values`` along the first axis; 0 for an empty run."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow list for each run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """The items of all lists of a column, one list after another."""
    return column.combine_chunks().flatten().to_numpy()


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the given links connect it with."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
