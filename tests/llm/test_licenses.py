"""Test the suffix automaton against brute force, and license detection on synthetic documents."""

import itertools
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlytics.llm.automaton import SuffixAutomaton
from matchlytics.llm.license_texts import PHRASES, TEMPLATES
from matchlytics.llm.licenses import scan_licenses
from matchlytics.llm.queries import license_report
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TOKENS = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_return_longest_matches_and_all_occurrences(
    sequences, tokens
):
    def find_occurrences(pattern):
        return [
            (index, end)
            for index, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            (
                end - start
                for start in range(end)
                if find_occurrences(tokens[start:end])
            ),
            default=0,
        )
        assert automaton.ends[state] == find_occurrences(tokens[end - length : end])


def test_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = (
        "Under the|MIT_license|apache License|version 2|CC-BY|nc|é|cc by nc".split("|")
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice("  \n.\u00a0") for _ in range(i % 40)
        )
        for i in range(300)
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *start_bounds,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    assert sorted(license_report(spark, str(tmp_path)).collect()) == expected


def test_each_template_is_distinguished_from_similar_licenses(spark):
    rows = [(i, f"two words {text} more") for i, (_, text) in enumerate(TEMPLATES)]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert row.spans == [(TEMPLATES[row.doc_id][0], 2, row.n_words - 1, 1.0)]


def test_matches_are_chained_across_gaps_but_only_in_order(spark):
    words = [f"t{i}" for i in range(30)]
    texts = [
        [*words[:10], "Some", "Holder", "2020", *words[12:]],
        [*words[:15], *["filler"] * 21, *words[15:]],
        [*words[15:], *words[:15]],
        words * 2,
    ]
    docs = documents(spark, [(i, " # ".join(text)) for i, text in enumerate(texts)])
    actual = scan_licenses(docs, [], [("own", " ".join(words))]).collect()
    assert [[span[1:] for span in row.spans] for row in actual] == [
        [(0, 31, pytest.approx(28 / 30))],
        [],
        [],
        [(0, 30, 1.0), (30, 60, 1.0)],
    ]


def brute_force_max_coverage(text, template, min_match, max_gap):
    """Try every chain of maximal matches and return the most template words that one covers."""
    matches = []
    for i, j in itertools.product(range(len(text)), range(len(template))):
        length = len(os.path.commonprefix([text[i:], template[j:]]))
        if length >= min_match and not (i and j and text[i - 1] == template[j - 1]):
            matches.append((i + length, j + length, length))

    def max_extension(end, template_end):
        gains = (
            min(length, next_end - end, next_template_end - template_end)
            + max_extension(next_end, next_template_end)
            for next_end, next_template_end, length in matches
            if 0 < next_end - end <= length + max_gap
            and 0 < next_template_end - template_end <= length + max_gap
        )
        return max(gains, default=0)

    return max(
        (
            length + max_extension(end, template_end)
            for end, template_end, length in matches
        ),
        default=0,
    )


def test_best_span_coverage_matches_brute_force(spark):
    rng = random.Random(2)
    template, *texts = (
        "".join(rng.choices("abc", k=size)) for size in [16, *range(10, 60)] * 3
    )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = scan_licenses(
        docs, [], [("own", " ".join(template))], max_gap=4, min_coverage=0.01
    )
    max_coverages = [
        max((span.coverage for span in row.spans), default=0)
        for row in actual.collect()
    ]
    assert max_coverages == [
        brute_force_max_coverage(text, template, 3, 4) / 16 for text in texts
    ]
    assert len(set(max_coverages)) > 6


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, f"{generate_text(0, 300_000)} cc by nc", None, None),
    ]
    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    expected_long_doc = (None, 300_003, [("cc-by-nc", 300_000)], [])
    assert actual == [(1, 0, [], []), (1, 0, [], []), (2, 0, [], []), expected_long_doc]
    assert scan_licenses(documents(spark, [])).collect() == []
