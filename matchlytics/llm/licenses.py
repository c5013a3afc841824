"""License notice detection using a word-level suffix automaton.

Each text is streamed through a single automaton built from all phrases and templates, which gives
the longest match ending at each word. A phrase is reported only when it matches in full.
Sufficiently long template matches are chained in order, so a notice is still detected when names,
years or comment markers interrupt it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from matchlytics.llm.automaton import SuffixAutomaton
from matchlytics.llm.license_texts import PHRASES, TEMPLATES
from matchlytics.llm.sharing import share
from matchlytics.llm.text import map_text_slices, split_ascii_words

Labelled = Sequence[tuple[str, str]]

_PLACE = {"label": pa.string(), "start": pa.int64()}
_SPAN = {**_PLACE, "end": pa.int64(), "coverage": pa.float64()}
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_PLACE)),
        "spans": pa.list_(pa.struct(_SPAN)),
    }
)


class _Match(NamedTuple):
    """An exact match of ``length`` words, with exclusive end offsets in the text and template."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """Ordered matches spanning words ``[start, end)``, with ``covered`` matched words in total."""

    covered: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    phrases: Labelled = PHRASES,
    templates: Labelled = TEMPLATES,
    *,
    min_match: int = 3,
    max_gap: int = 20,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase occurrences and matched template spans.

    Texts are split on non-alphanumeric ASCII characters with A-Z lowercased, and word offsets are
    zero-based. ``phrases`` lists ``(label, start)``. ``spans`` lists ``(label, start, end,
    coverage)`` for chains of matches of at least ``min_match`` words, at most ``max_gap`` words
    apart, that cover at least ``min_coverage`` of a template. Overlapping spans are resolved by
    most matched words, then highest coverage, then ascending label.

    Texts are scanned in full, without a shuffle. A null or empty text has no words and empty lists.
    Duplicate rows and null ids are preserved, and empty input produces no rows. Other columns are
    ignored. A text is never chunked, so memory use is proportional to its length.
    """
    scanner = _Scanner(phrases, templates, min_match, max_gap, min_coverage)
    get_scanner = share(docs.sparkSession, scanner)
    findings = map_text_slices(
        lambda texts: get_scanner().scan(texts),
        from_arrow_type(_FINDINGS_TYPE).simpleString(),
    )
    return docs.select("doc_id", findings.alias("found")).select("doc_id", "found.*")


class _Scanner:
    def __init__(
        self,
        phrases: Labelled,
        templates: Labelled,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        patterns = [*phrases, *templates]
        words = split_ascii_words(pa.array([text for _, text in patterns], pa.string()))
        self._sizes = np.diff(words.bounds).tolist()
        if not patterns or not all(self._sizes):
            raise ValueError(
                "There must be phrases or templates, each with at least one word."
            )
        self._labels = [label for label, _ in patterns]
        self._n_phrases = len(phrases)
        self._vocabulary = words.vocabulary
        sequences = np.split(words.codes, words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min(min_match, *self._sizes)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_ascii_words(texts)
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        sequences = np.split(token_ids[words.codes], words.bounds[1:-1])
        return pa.array(
            [self._findings(tokens) for tokens in sequences], _FINDINGS_TYPE
        )

    def _findings(self, tokens: np.ndarray) -> tuple[int, list, list]:
        phrase_hits, candidates = [], []
        for pattern_id, matches in self._maximal_matches(tokens).items():
            label, size = self._labels[pattern_id], self._sizes[pattern_id]
            if pattern_id < self._n_phrases:
                phrase_hits += [
                    (label, match.end - size)
                    for match in matches
                    if match.length == size
                ]
                continue
            long_matches = [
                match for match in matches if match.length >= min(self._min_match, size)
            ]
            for covered, start, end in self._chains(sorted(long_matches)):
                if covered / size >= self._min_coverage:
                    candidates.append((-covered, -covered / size, label, start, end))

        spans, occupied = [], np.zeros(len(tokens), bool)
        for _, neg_coverage, label, start, end in sorted(candidates):
            if not occupied[start:end].any():
                occupied[start:end] = True
                spans.append((label, start, end, -neg_coverage))
        return len(tokens), *(
            sorted(hits, key=lambda x: (x[1], x[0])) for hits in (phrase_hits, spans)
        )

    def _statistics(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for the longest match ending at each candidate word.

        Out-of-vocabulary words reset the automaton, so short runs between them can be skipped.
        """
        resets = np.concatenate([[-1], np.flatnonzero(tokens < 0), [len(tokens)]])
        for run in np.flatnonzero(np.diff(resets) > self._shortest):
            start = int(resets[run]) + 1
            match_stats = self._automaton.matching_statistics(
                tokens[start : resets[run + 1]].tolist()
            )
            for end, (state, length) in enumerate(match_stats, start + 1):
                yield end, state, length

    def _maximal_matches(self, tokens: np.ndarray) -> dict[int, list[_Match]]:
        """Return the matches that cannot be extended in either direction, keyed by pattern id."""
        matches_by_start = {}
        for end, *longest_match in self._statistics(tokens):
            lengths: dict[tuple[int, int], int] = {}
            for state, length in self._automaton.suffixes(*longest_match):
                if length < self._shortest:
                    break
                for occurrence in self._automaton.ends[state]:
                    lengths.setdefault(occurrence, length)
            for (pattern_id, pattern_end), length in lengths.items():
                matches_by_start[pattern_id, end - length, pattern_end - length] = (
                    _Match(end, pattern_end, length)
                )

        matches = defaultdict(list)
        for (pattern_id, _, _), match in matches_by_start.items():
            matches[pattern_id].append(match)
        return matches

    def _chains(self, matches: list[_Match]) -> list[_Chain]:
        """Return the chain with the highest template coverage ending at each match."""
        chains: list[_Chain] = []
        for index, match in enumerate(matches):
            best = _Chain(match.length, match.end - match.length, match.end)
            for prev_index in reversed(range(index)):
                text_distance = match.end - matches[prev_index].end
                template_distance = (
                    match.template_end - matches[prev_index].template_end
                )
                if text_distance - match.length > self._max_gap:
                    break
                gain = min(match.length, text_distance, template_distance)
                if gain > 0 and template_distance - match.length <= self._max_gap:
                    prev_chain = chains[prev_index]
                    best = max(
                        best,
                        _Chain(prev_chain.covered + gain, prev_chain.start, match.end),
                    )
            chains.append(best)
        return chains
