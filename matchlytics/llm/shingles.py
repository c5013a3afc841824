"""Compare texts by word shingles: the executor-side part of near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from matchlytics.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    lists,
    concat_ranges,
    segment_sums,
    mix64,
)
from matchlytics.llm.darts import dart_minhash
from matchlytics.llm.text import split_words

COORDINATE_DTYPE = np.dtype("<u2")
TILE = ["bucket", "low", "high"]

_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class ShingleMatcher:
    """Match texts whose shingle counts have a weighted Jaccard similarity (the sum of the minimum
    counts divided by the sum of the maximum counts) of at least ``threshold``.

    With the defaults, the false negative rate exactly at the threshold is about five in a million.
    ``block_load`` limits the shingles on each side of a tile, with an overhead of 1000 per text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    block_load: int = 1_000_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_width, self.block_load
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and all sizes must be positive"
            )

    def similar(self, overlap, total_size):
        """Return whether two texts match, given their overlap and summed size (numbers or columns)."""
        return overlap / (total_size - overlap) >= self.threshold

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash ``signature`` and the ``load`` it adds to a tile."""
        shingles, counts, offsets = shingle_counts(texts, self.shingle_words)
        hashes = dart_minhash(
            shingles, counts.astype(float), offsets, self.bands * self.band_width
        )
        signatures = pa.array(
            [row.tobytes() for row in hashes.astype(COORDINATE_DTYPE)]
        )
        loads = pa.array(segment_sums(counts, offsets) + 1000)
        return pa.StructArray.from_arrays([signatures, loads], ["signature", "load"])

    def bags(self, texts: pa.Array) -> pa.Array:
        """Return shingle multisets, numbering duplicates so set intersection respects counts."""
        shingles, counts, offsets = shingle_counts(texts, self.shingle_words)
        return lists(
            concat_ranges(shingles.view(np.int64), counts),
            sizes_to_offsets(counts)[offsets],
        )

    def plausible(self, tile: pa.Table) -> pa.Table:
        """Return the nodes with a candidate match in another component, and their ``partners``.

        Each candidate pair is emitted only in the first LSH band in which it collides.
        """
        node, component, block = (
            tile[name].to_numpy() for name in ("node", "component", "block")
        )
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        signature_bytes = b"".join(tile["signature"].to_numpy())
        signatures = np.frombuffer(signature_bytes, COORDINATE_DTYPE).reshape(
            len(node), -1
        )
        expected = signatures.shape[1] * self.threshold
        min_matches = expected - _STANDARD_ERRORS * math.sqrt(
            expected * (1 - self.threshold)
        )

        candidates = [node[:0]] * len(node)
        has_candidate = np.zeros(len(node), bool)
        for row in np.flatnonzero(block == low):
            eligible = (
                component > component[row]
                if low == high
                else component != component[row]
            )
            other_rows = np.flatnonzero(eligible & (block == high))
            matches = signatures[other_rows] == signatures[row]
            similar_idx = np.flatnonzero(
                matches.sum(axis=1, dtype=np.uint16) >= min_matches
            )
            if len(similar_idx):
                prev_bands = matches[similar_idx].reshape(
                    -1, self.bands, self.band_width
                )[:, :band]
                new_rows = other_rows[similar_idx[~prev_bands.all(axis=2).any(axis=1)]]
                candidates[row], has_candidate[new_rows] = node[new_rows], True
                has_candidate[row] |= len(new_rows) > 0
        adjacency = lists(
            np.concatenate(candidates),
            sizes_to_offsets([len(ids) for ids in candidates]),
        )
        members = tile.select([*TILE, "node", "component"])
        return members.append_column("partners", adjacency).filter(has_candidate)

    def confirmed(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return edges between components, skipping already connected pairs."""
        node_to_row = {node: row for row, node in enumerate(tile["node"].to_pylist())}
        bags = tile["shingles"].to_numpy()
        component = tile["component"].to_numpy()
        roots = component.copy()
        for row, candidates in enumerate(tile["partners"].to_numpy()):
            for other in map(node_to_row.__getitem__, candidates.tolist()):
                if roots[row] != roots[other]:
                    overlap = len(
                        np.intersect1d(bags[row], bags[other], assume_unique=True)
                    )
                    if self.similar(overlap, len(bags[row]) + len(bags[other])):
                        roots[roots == roots[other]] = roots[row]
        return pa.table({"node": component, "root": roots}).filter(roots != component)


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts, and the per-text offsets."""
    words = split_words(texts)
    hashes = rolling = words.hashes()[words.codes]
    for offset in range(1, shingle_size):
        rolling = rolling[:-1] * GOLDEN_GAMMA + hashes[offset:]
    rolling = mix64(rolling)

    histograms = []
    for index, (start, stop) in enumerate(zip(words.bounds, words.bounds[1:])):
        if stop - start >= shingle_size:
            text_shingles = rolling[start : stop - shingle_size + 1]
        else:
            hash_input = hashes[start:stop].tobytes() or texts[index].as_buffer()
            text_shingles = np.array([xxhash.xxh3_64_intdigest(hash_input)], np.uint64)
        histograms.append(np.unique(text_shingles, return_counts=True))
    shingles, counts = zip(*histograms)
    return (
        np.concatenate(shingles),
        np.concatenate(counts),
        sizes_to_offsets(list(map(len, counts))),
    )
