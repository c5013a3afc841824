"""Exact term-at-a-time top-k search with a limited set of accumulators (Moffat & Zobel, 1996)."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending ``docs``, their ``impacts``, and the ``greatest`` impact."""

    docs: np.ndarray
    impacts: np.ndarray
    greatest: int


class Accumulators:
    """Reusable score accumulators for sequential queries over documents numbered from 0."""

    def __init__(self, n_docs: int) -> None:
        self._scores = np.zeros(n_docs, np.int64)
        self._in_use = np.zeros(n_docs, bool)
        self.created = 0

    def top(
        self, terms: Sequence[tuple[int, Postings]], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring above 0 and their scores; lower ids win ties.

        ``terms`` pairs each term's weight with its postings. Term order does not affect the result,
        but processing the rarest terms first uses the fewest accumulators.
        """
        term_bounds = (
            weight * postings.greatest for weight, postings in reversed(terms)
        )
        remaining_bounds = [*accumulate(term_bounds)][::-1]
        docs, scores, n_read = self._admit(terms, remaining_bounds, k)
        for (weight, postings), max_remaining in zip(
            terms[n_read:], remaining_bounds[n_read:]
        ):
            if len(docs) > k:
                can_reach_top_k = scores + max_remaining >= _kth_largest(scores, k)
                docs = docs[can_reach_top_k]
                scores = scores[can_reach_top_k]
            positions = postings.docs[:-1].searchsorted(docs)
            scores += (
                weight
                * postings.impacts[positions]
                * (postings.docs[positions] == docs)
            )
        top_indices = np.lexsort((docs, -scores))[: min(k, np.count_nonzero(scores))]
        return docs[top_indices], scores[top_indices]

    def _admit(
        self, terms: Sequence[tuple[int, Postings]], remaining_bounds: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan full posting lists while an unseen document could still reach the k-th score."""
        docs, n_read = np.zeros(0, np.int32), 0
        for (weight, postings), max_remaining in zip(terms, remaining_bounds):
            if len(docs) >= k and max_remaining < _kth_largest(self._scores[docs], k):
                break
            docs = np.append(docs, postings.docs[~self._in_use[postings.docs]])
            self._in_use[postings.docs] = True
            self._scores[postings.docs] += weight * postings.impacts
            n_read += 1
        scores = self._scores[docs]
        self._scores[docs], self._in_use[docs] = 0, False
        self.created += len(docs)
        return docs, scores, n_read


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k]
