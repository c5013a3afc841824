"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho & Dietzfelbinger, 2009).

Maps ``n`` distinct 64-bit keys to slots 0 to ``n - 1``. Keys are hashed into groups of two on
average, and each group stores one *displacement*: the seed that maps all its keys to free slots
or, for a single-key group, the bitwise complement of the slot. Unknown keys also map to a slot,
so callers store a fingerprint in each slot to check membership.
"""

import itertools

import numpy as np

from matchlytics.llm.arrays import mix64

DISPLACEMENT = np.dtype("<i4")


def group_count(n_keys: int) -> int:
    """Return the size of the displacement table for ``n_keys`` keys."""
    return n_keys // 2 + 1


def groups_of(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's index into the displacement table."""
    return (mix64(keys) % np.uint64(group_count(n_keys))).astype(np.int64)


def slots_of(keys: np.ndarray, displacements: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given the displacement of its group."""
    hashed_slots = mix64(keys ^ mix64(displacements.astype(np.uint64))) % np.uint64(
        n_keys
    )
    return np.where(displacements < 0, ~displacements, hashed_slots.astype(np.int64))


def find_displacements(keys: np.ndarray) -> np.ndarray:
    """Build the displacement table for distinct unsigned keys, independent of input order."""
    n_keys, keys = len(keys), np.unique(keys)
    if len(keys) < n_keys:
        raise ValueError("A perfect hash needs distinct keys")
    groups = groups_of(keys, n_keys)
    order = np.argsort(groups, kind="stable")
    keys, groups = keys[order], groups[order]
    sizes = np.bincount(groups)[groups]

    displacements = np.zeros(group_count(n_keys), DISPLACEMENT)
    occupied = np.zeros(n_keys, bool)
    # Large groups are the hardest to place, so process them first, while most slots are free.
    for size in np.unique(sizes[sizes > 1])[::-1]:
        group_keys = keys[sizes == size].reshape(-1, size)
        pending = groups[sizes == size][::size]
        for seed in itertools.count():
            slots = slots_of(group_keys, np.array([seed]), n_keys)
            placed = _collision_free_mask(slots, occupied)
            occupied[slots[placed]], displacements[pending[placed]] = True, seed
            group_keys = group_keys[~placed]
            pending = pending[~placed]
            if not len(pending):
                break
    displacements[groups[sizes == 1]] = ~np.flatnonzero(~occupied)
    return displacements


def _collision_free_mask(slots: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose slots are all free, resolving collisions by first occurrence."""
    mask = ~occupied[slots].any(axis=1)
    candidate_slots = slots[mask]
    is_first = np.zeros(candidate_slots.size, bool)
    is_first[np.unique(candidate_slots, return_index=True)[1]] = True
    mask[mask] = is_first.reshape(candidate_slots.shape).all(axis=1)
    return mask
