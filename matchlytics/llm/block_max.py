"""Exact top-k sparse inner product search using a block-max inverted index (Ding & Suel, 2011).

The indexed vectors are split into blocks, and the index stores each common term's maximum weight
per block. Rare terms have short posting lists and are scored exhaustively. The block maxima and the
L2 norm of a vector's common-term weights give an upper bound on the common terms' contribution.
Vectors are scored in descending order of upper bound until none can reach the current k-th score.
"""

import numpy as np

from matchlytics.llm.arrays import sizes_to_offsets, expand_runs, concat_ranges

_BUILD_BATCH_SIZE = 2048
# Relax the pruning threshold, since rounding can push an upper bound below the true score.
_PRUNING_FACTOR = 1 - 1e-6


class BlockMaxIndex:
    """Block-max index over sparse vectors in CSR layout.

    ``offsets`` delimits each vector's ascending ``terms`` and positive ``weights``.
    Terms below ``common_from`` are treated as rare, which affects performance but not results.
    Ties are broken by ascending ``ids``, or by input order if no ids are given.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_size: int = 64,
        common_from: int = 0,
        ids: np.ndarray | None = None,
    ) -> None:
        n_vectors = len(offsets) - 1
        common_indices = np.flatnonzero(terms >= common_from)
        n_blocks = -(-n_vectors // block_size)
        n_common = terms.max(initial=-1) + 1 - common_from
        self._ids = np.arange(n_vectors) if ids is None else ids
        self._common_from = common_from
        self._bounds = np.searchsorted(common_indices, offsets)
        self._terms = (terms[common_indices] - common_from).astype(
            np.min_scalar_type(n_common)
        )
        self._weights = weights[common_indices]
        self._maxima = np.zeros((max(n_common, 0), n_blocks), weights.dtype)
        squared_norms = np.zeros(n_blocks * block_size)

        doc_freqs = np.zeros(common_from + len(self._maxima), np.int64)
        np.add.at(doc_freqs, terms, 1)
        self._starts = sizes_to_offsets(doc_freqs[:common_from])
        self._rare_vectors = np.empty(self._starts[-1], np.int32)
        self._rare_weights = np.empty(self._starts[-1], weights.dtype)

        # Index the vectors in batches to avoid a temporary copy of all postings.
        write_offsets = self._starts[:-1].copy()
        for start in range(0, n_vectors, _BUILD_BATCH_SIZE):
            batch_offsets = offsets[start : start + _BUILD_BATCH_SIZE + 1]
            order = np.argsort(
                terms[batch_offsets[0] : batch_offsets[-1]], kind="stable"
            )
            vector = start + expand_runs(np.diff(batch_offsets))[0][order]
            term = terms[batch_offsets[0] + order]
            weight = weights[batch_offsets[0] + order]
            n_rare = np.searchsorted(term, common_from)
            rare_terms, counts = np.unique(term[:n_rare], return_counts=True)
            positions = concat_ranges(write_offsets[rare_terms], counts)
            self._rare_vectors[positions] = vector[:n_rare]
            self._rare_weights[positions] = weight[:n_rare]
            write_offsets[rare_terms] += counts
            vector = vector[n_rare:]
            term = term[n_rare:] - common_from
            weight = weight[n_rare:]
            np.maximum.at(self._maxima, (term, vector // block_size), weight)
            np.add.at(squared_norms, vector, weight.astype(float) ** 2)
        self._lengths = (
            np.sqrt(squared_norms).astype(np.float32).reshape(n_blocks, block_size)
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors that contain a query term."""
        is_rare = terms < self._common_from
        rare_scores = self._rare_sums(terms[is_rare], weights[is_rare])
        is_common = ~is_rare & (terms < self._common_from + len(self._maxima))
        common_terms = terms[is_common] - self._common_from
        query = np.zeros(len(self._maxima))
        query[common_terms] = weights[is_common]

        common_bounds = (
            (query[common_terms, None] * self._maxima[common_terms])
            .sum(axis=0)
            .astype(np.float32)
        )
        upper_bounds = self._lengths * np.float32(np.linalg.norm(query))
        np.minimum(upper_bounds, common_bounds[:, None], out=upper_bounds)
        upper_bounds += rare_scores.reshape(upper_bounds.shape).astype(np.float32)
        block_bounds = upper_bounds.max(axis=1)

        # Seed the pruning threshold by scoring the vector with the highest bound in each top block.
        top_blocks = np.argsort(-block_bounds)[
            : min(2 * k, np.count_nonzero(block_bounds))
        ]
        seeds = top_blocks * upper_bounds.shape[1] + upper_bounds[top_blocks].argmax(
            axis=1
        )
        threshold = (
            np.sort(self._score(seeds, query, rare_scores)[1])[-k]
            if len(seeds) >= k
            else 0
        )
        upper_bounds = upper_bounds.ravel()
        candidates = np.flatnonzero(
            upper_bounds > np.float32(threshold * _PRUNING_FACTOR)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        top_vectors = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4 * k
        while len(candidates):
            batch, batch_scores = self._score(
                candidates[:batch_size], query, rare_scores
            )
            top_vectors = np.append(top_vectors, batch)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((self._ids[top_vectors], -scores))[:k]
            top_vectors = top_vectors[top_k]
            scores = scores[top_k]
            candidates = candidates[batch_size:]
            # Grow the batch size on each iteration to limit the number of array operations.
            candidates = candidates[
                upper_bounds[candidates] > scores[-1] * _PRUNING_FACTOR
            ]
            batch_size = 4 * batch_size
        return top_vectors[scores > 0], scores[scores > 0]

    def _rare_sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if not len(terms):
            return np.zeros(self._lengths.size)
        starts = self._starts[terms]
        stops = self._starts[terms + 1]
        posting_slices = list(map(slice, starts.tolist(), stops.tolist()))
        vectors = np.concatenate(
            [self._rare_vectors[s] for s in posting_slices], dtype=np.intp
        )
        products = np.concatenate(
            [self._rare_weights[s] for s in posting_slices], dtype=float
        )
        products *= np.repeat(weights, stops - starts)
        return np.bincount(vectors, products, self._lengths.size)

    def _score(
        self, vectors: np.ndarray, query: np.ndarray, rare_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._bounds[vectors + 1] - self._bounds[vectors]
        postings = concat_ranges(self._bounds[vectors], sizes)
        products = query[self._terms[postings]] * self._weights[postings]
        segment_ids = np.repeat(np.arange(len(vectors)), sizes)
        return vectors, rare_scores[vectors] + np.bincount(
            segment_ids, products, len(vectors)
        )
