"""Deterministic stratified train/test split with exact class proportions and no row shuffle."""

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.schemas import OUTCOMES

# Default test set fraction and sampling seed.
TEST_SHARE = 0.2
SEED = 42

_BITS_PER_PASS = 10
_MAX_LISTED = 4096


def stratified_split(
    labelled: DataFrame, test: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for a ``test`` fraction of each ``result``, to the nearest row."""
    return labelled.withColumn("is_test", holdout_flag(labelled, test, seed))


def holdout_flag(
    labelled: DataFrame, test: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Build a predicate on ``match_id`` and ``result`` that is true for test set matches.

    Each match's unique id is hashed to 64 bits with the seed, and the matches with the lowest
    hashes in each result class are held out.
    """
    if not 0 <= test <= 1:
        raise ValueError(f"test must be a share between 0 and 1, not {test}")
    match_hash = F.xxhash64(F.lit(seed), "match_id")
    cutoffs = _find_hash_cutoffs(
        labelled.select("result", match_hash.alias("ticket")), test
    )
    return F.coalesce(match_hash <= _lookup_by_result(cutoffs), F.lit(False))


class _HashRange(NamedTuple):
    """A bucket of hashes sharing a prefix; ``place`` is the target hash's 1-based rank in it."""

    prefix: int
    size: int
    place: int


def _find_hash_cutoffs(hashes: DataFrame, share: float) -> dict[int, int]:
    """Find the highest held-out hash for each result class that has test rows.

    Uses radix selection: each pass counts hashes by prefix and keeps the bucket containing the
    cutoff. This takes two narrow scans for millions of rows and four for trillions.
    """
    shift = 64 - _BITS_PER_PASS
    counts = _count_prefixes(hashes, shift)
    ranks = {
        result: math.floor(share * sum(n.values()) + 0.5)
        for result, n in counts.items()
    }
    while True:
        buckets = {
            result: _find_hash_range(counts[result], n)
            for result, n in ranks.items()
            if n
        }
        prefixes = {result: bucket.prefix for result, bucket in buckets.items()}
        if shift == 0 or not buckets:
            return prefixes
        hashes = hashes.filter(
            F.shiftright("ticket", shift) == _lookup_by_result(prefixes)
        )
        ranks = {result: bucket.place for result, bucket in buckets.items()}
        can_collect = all(bucket.size <= _MAX_LISTED for bucket in buckets.values())
        shift = 0 if can_collect else max(0, shift - _BITS_PER_PASS)
        counts = _count_prefixes(hashes, shift)


def _count_prefixes(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    """Count hashes by result and prefix, collecting at most a few thousand rows per result."""
    grouped = hashes.groupBy("result", F.shiftright("ticket", shift))
    counts = defaultdict(dict)
    for result, prefix, n in grouped.count().collect():
        counts[result][prefix] = n
    return counts


def _find_hash_range(counts: dict[int, int], place: int) -> _HashRange:
    for prefix, size in sorted(counts.items()):
        if place <= size:
            return _HashRange(prefix, size, place)
        place -= size
    raise RuntimeError("The matches changed while they were being split.")


def _lookup_by_result(values: dict[int, int]) -> Column:
    return F.get(
        F.array(*(F.lit(values.get(r)).cast("long") for r in OUTCOMES)), "result"
    )
