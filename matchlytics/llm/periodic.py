"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

The word sequence is split into blocks of 2, 4, 8, ... words. A run whose period is about two to
four blocks contains a full block that repeats one period later. Each block is therefore convolved
with the window that follows it, and each match seeds an extension in both directions, with the
match distance as the period. Scales are processed from fine to coarse, and extensions skip over
known runs, which keeps the cost at O(n log^2 n) even for a text of one repeated word.
"""

import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets, lists
from matchlytics.llm.ntt import find_occurrences
from matchlytics.llm.text import Words, map_text_slices, split_on_whitespace

_REPORT_TYPE = (
    "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, "
    "collapsed: string>"
)
# Maximum words transformed or compared per array operation, unless a single block is larger.
_WORDS_PER_BATCH = 1 << 16
_NO_NEXT_OCCURRENCE = np.iinfo(np.int32).max
_WORD_END = re.compile(r"(?<=\S)(?=\s)", re.ASCII)


class Runs(NamedTuple):
    """Periodic runs as parallel arrays. Run ``i`` covers positions ``[start[i], stop[i])``."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[indexer] for column in self))


class _Scale(NamedTuple):
    """A block size in words and the range of periods it detects, ``nearest`` to ``farthest``."""

    block: int
    nearest: int
    farthest: int


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of at
    least ``min_length`` words that contains its smallest period at least twice and cannot be
    extended in either direction. ``runs`` lists ``(start, length, period)`` sorted by start, then
    period; runs may overlap or nest. ``collapsed`` drops every word of a run after its first period
    and joins the remaining words with single spaces.

    A null or empty text has no words, no runs and an empty ``collapsed``. Rows are processed
    independently without a shuffle, so duplicate rows and null ids pass through, and empty input
    gives empty output. Other columns are ignored. Each text is processed whole, so memory usage is
    proportional to its length.
    """
    _validate_min_length(min_length)
    report = map_text_slices(
        lambda texts: _build_report(texts, min_length), _REPORT_TYPE
    )
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def collapse_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Remove from ``text`` the words that ``periodic_runs`` drops, keeping all rows and columns.

    Each word is removed with its leading whitespace. All other whitespace is kept, preserving lines
    and indentation. Texts without a run, including null and empty ones, stay byte-identical.
    Duplicate rows get the same result, and no column names can collide. The cost is the same as for
    ``periodic_runs``.
    """
    _validate_min_length(min_length)
    collapsed = map_text_slices(
        lambda texts: _collapse_texts(texts, min_length), "string"
    )
    return docs.withColumn("text", F.coalesce(collapsed, "text"))


def find_runs(words: Words, min_length: int) -> Runs:
    """Return the runs of all texts as positions in ``words.codes``, sorted by start and period."""
    # Surround each text with unique sentinels so that no run crosses a text boundary.
    sentinels = words.bounds + np.arange(len(words.bounds))
    codes = np.insert(
        words.codes, words.bounds, len(words.vocabulary) + np.arange(len(sentinels))
    )
    gaps = _next_occurrence_distances(codes, sentinels)
    runs = Runs(*np.zeros((3, 0), np.int64))
    block_size = 1
    for scale in _scales(min_length, int(np.diff(words.bounds).max(initial=0))):
        while block_size < scale.block:
            gaps = np.maximum(gaps[:-1:2], gaps[1::2])
            block_size = 2 * block_size
        # A block can only match in its window if all its words recur within the maximum period.
        blocks = np.flatnonzero(gaps <= scale.farthest) * block_size
        if len(blocks):
            found = _extend_seeds(
                codes, *_find_seeds(codes, blocks, scale), block_size, runs
            )
            long_enough = found.stop - found.start >= np.maximum(
                min_length, 2 * found.period
            )
            runs = _deduplicate_runs(runs, found.take(long_enough))
    runs = runs.take(np.lexsort((runs.period, runs.start)))
    sentinels_before = np.searchsorted(sentinels, runs.start)
    return Runs(
        runs.start - sentinels_before, runs.stop - sentinels_before, runs.period
    )


def _validate_min_length(min_length: int) -> None:
    if min_length < 2:
        raise ValueError("min_length must be at least 2")


def _keep_mask(words: Words, runs: Runs) -> np.ndarray:
    """Return a mask that excludes every word of a run after its first period."""
    size = len(words.codes) + 1
    deltas = np.bincount(runs.start + runs.period, None, size) - np.bincount(
        runs.stop, None, size
    )
    return np.cumsum(deltas[:-1]) == 0


def _collapse_texts(texts: pa.Array, min_length: int) -> pa.Array:
    """Collapse each text's runs. Texts without runs yield null to avoid sending them back."""
    words = split_on_whitespace(texts)
    collapsed = [None] * len(texts)
    runs = find_runs(words, min_length)
    mask = _keep_mask(words, runs)
    for row in np.flatnonzero(np.diff(np.searchsorted(runs.start, words.bounds))):
        row_mask = mask[words.bounds[row] : words.bounds[row + 1]].tolist()
        # Trailing whitespace splits into one extra element, which is always kept.
        collapsed[row] = "".join(
            compress(_WORD_END.split(texts[row].as_py()), [*row_mask, True])
        )
    return pa.array(collapsed, texts.type)


def _build_report(texts: pa.Array, min_length: int) -> pa.Array:
    words = split_on_whitespace(texts)
    runs = find_runs(words, min_length)
    run_offsets = np.searchsorted(runs.start, words.bounds)
    start = runs.start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [start, runs.stop - runs.start, runs.period], ["start", "length", "period"]
    )

    mask = _keep_mask(words, runs)
    tokens = lists(
        words.vocabulary.take(words.codes[mask]), sizes_to_offsets(mask)[words.bounds]
    )
    collapsed = pc.binary_join(tokens, pa.scalar(" ", texts.type))
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), lists(run_structs, run_offsets), collapsed],
        ["n_words", "runs", "collapsed"],
    )


def _scales(min_length: int, max_text_length: int) -> Iterator[_Scale]:
    """Yield the block sizes and period ranges to search, from fine to coarse.

    Any ``2 * block_size - 1`` consecutive words contain a full block. In a run, the span that
    repeats one period later is at least one period long and at least half of ``min_length``.
    """
    min_repeated = (min_length + 1) // 2
    block_size = 1 << ((min_repeated + 1) // 2).bit_length() - 1
    min_period = 1
    while 2 * min_period <= max_text_length:
        yield _Scale(block_size, min_period, 4 * block_size - 2)
        block_size, min_period = 2 * block_size, 4 * block_size - 1


def _next_occurrence_distances(codes: np.ndarray, sentinels: np.ndarray) -> np.ndarray:
    """Return the distance from each word to its next occurrence in the same text."""
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = sorted_keys & 0xFFFFFFFF
    has_next = np.diff(sorted_keys >> 32) == 0
    distances = np.full(len(codes), _NO_NEXT_OCCURRENCE, np.int32)
    distances[positions[:-1][has_next]] = np.diff(positions)[has_next]
    distance_to_end = np.repeat(sentinels[1:], np.diff(sentinels)) - np.arange(
        len(codes) - 1
    )
    distances[:-1][distances[:-1] >= distance_to_end] = _NO_NEXT_OCCURRENCE
    return distances


def _find_seeds(
    codes: np.ndarray, blocks: np.ndarray, scale: _Scale
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block position and match distance for every match of a block in its window."""
    pattern = np.arange(scale.block)[:, None]
    window = np.arange(scale.nearest, scale.farthest + scale.block)[:, None]
    batch_size = max(1, _WORDS_PER_BATCH // len(window))
    positions = []
    distances = []
    for batch in (
        blocks[i : i + batch_size] for i in range(0, len(blocks), batch_size)
    ):
        shifts, columns = find_occurrences(
            codes[batch + pattern], codes.take(batch + window, mode="clip")
        )
        positions.append(batch[columns])
        distances.append(scale.nearest + shifts)
    return np.concatenate(positions), np.concatenate(distances)


def _extend_seeds(
    codes: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
    block_size: int,
    known: Runs,
) -> Runs:
    """Extend each seed to the longest span that has the seed's distance as a period."""
    # Merge adjacent blocks with the same distance into one span, so only its ends need extending.
    seeds = np.sort(distances << 32 | positions)
    is_start = np.diff(seeds, prepend=-1) != block_size
    first = seeds[is_start] & 0xFFFFFFFF
    last = seeds[np.roll(is_start, -1)] & 0xFFFFFFFF
    period = seeds[is_start] >> 32

    # If two equal blocks both lie in finer runs, the match extends until either run ends.
    finer = known.take(
        (2 * known.period <= block_size) & (known.stop - known.start >= block_size)
    )
    start = first - np.minimum(
        *(_margins(finer, pos, block_size)[0] for pos in (first, first + period))
    )
    stop = last + np.minimum(
        *(_margins(finer, pos, block_size)[1] for pos in (last, last + period))
    )
    start -= _match_lengths(codes, start - 1, period, -1)
    stop += block_size + _match_lengths(codes, stop + block_size, period, 1)
    return Runs(start, stop + period, period)


def _margins(runs: Runs, positions: np.ndarray, block_size: int) -> np.ndarray:
    """Return how far each block's enclosing run extends before and after it, or 0 without one."""
    if not len(runs.start):
        return np.zeros((2, len(positions)), np.int64)
    enclosing = runs.take((np.searchsorted(runs.start, positions, "right") - 1).clip(0))
    margins = np.stack(
        [positions - enclosing.start, enclosing.stop - positions - block_size]
    )
    return margins * (margins >= 0).all(axis=0)


def _match_lengths(
    codes: np.ndarray, positions: np.ndarray, period: np.ndarray, step: int
) -> np.ndarray:
    """Scan from each position, counting consecutive words equal to the word one period later."""
    counts = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    stride = 1
    while len(active):
        idx = positions[active, None] + step * (
            counts[active, None] + np.arange(stride)
        )
        differs = codes.take(idx, mode="clip") != codes.take(
            idx + period[active, None], mode="clip"
        )
        stopped = differs.any(axis=1)
        counts[active] += np.where(stopped, differs.argmax(axis=1), stride)
        active = active[~stopped]
        stride = min(2 * stride, 1 + _WORDS_PER_BATCH // (1 + len(active)))
    return counts


def _deduplicate_runs(known: Runs, found: Runs) -> Runs:
    """Merge runs and deduplicate them by span, keeping the smallest period and sorting by start.

    Duplicates arise because a multiple of a run's period extends to the same span.
    """
    runs = Runs(*map(np.append, known, found))
    runs = runs.take(np.argsort(runs.period, kind="stable"))
    return runs.take(np.unique(runs.start << 32 | runs.stop, return_index=True)[1])
