"""Tests for line deduplication and its suffix array against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from matchlytics.llm.line_dedup import dedup_lines, drop_repeated_lines
from matchlytics.llm.suffix_array import suffix_array
from matchlytics.sources.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns

LONG_LINE = "one line that is long enough to count as a repeat all by itself"


def brute_force_line_dedup(rows, min_lines, min_chars):
    """Map each document ID to its deduplicated text and maximal repeated runs."""
    lines_by_doc = {
        doc_id: [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        for doc_id, text in rows
    }
    suffixes = {
        (doc_id, pos): [line for _, line in lines[pos:]]
        for doc_id, lines in lines_by_doc.items()
        for pos in range(len(lines))
    }
    doc_freq = Counter(
        line
        for doc_lines in lines_by_doc.values()
        for line in {line for _, line in doc_lines}
    )
    boilerplate = {
        line for line, n in doc_freq.items() if n >= 3 and len(line.split()) >= 2
    }

    def longest_repeat_length(key, other_keys):
        run = max(
            (commonprefix([suffixes[key], suffixes[x]]) for x in other_keys),
            key=len,
            default=[],
        )
        is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
        return len(run) if is_long or boilerplate.intersection(run) else 0

    expected = {}
    for doc_id, text in rows:
        duplicate_positions, repeats, prev_length, lines = (
            set(),
            [],
            0,
            lines_by_doc[doc_id],
        )
        for pos, (line_no, _) in enumerate(lines):
            key = doc_id, pos
            duplicate_positions.update(
                range(
                    pos,
                    pos + longest_repeat_length(key, [x for x in suffixes if x < key]),
                )
            )
            length = longest_repeat_length(key, [x for x in suffixes if x != key])
            if length and length >= prev_length:
                repeats.append((line_no, length))
            prev_length = length
        dropped_line_nos = {
            line_no
            for pos in duplicate_positions
            for line_no in range(
                lines[pos][0], lines[pos + (pos + 1 in duplicate_positions)][0] + 1
            )
        }
        remaining_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in dropped_line_nos
        ]
        expected[doc_id] = "\n".join(remaining_lines), repeats
    return expected


def test_suffix_array_is_sorted_with_exact_common_prefixes(spark, limit_groups):
    limit_groups(40)
    rng = random.Random(3)
    base = [rng.randrange(2) for _ in range(30)]
    sequences = [
        base,
        base,
        base[:21] + [5] + base[22:],
        base[7:20],
        [1] * 19,
        [0, 1] * 8,
        [7],
    ]
    suffixes = {
        100 * index + offset: (sequence[offset:], len(sequence))
        for index, sequence in enumerate(sequences)
        for offset in range(len(sequence))
    }
    rows = [
        (pos, suffix[0], len(suffix), size) for pos, (suffix, size) in suffixes.items()
    ]
    symbols_df = materialize(
        spark.createDataFrame(rows, "at long, symbol long, rest int, size long")
    )

    actual = sorted(suffix_array(symbols_df).collect(), key=lambda row: row.place)
    ordered_suffixes = [suffixes[row.at][0] for row in actual]
    assert ordered_suffixes == sorted(suffix for suffix, _ in suffixes.values())
    assert [row.before for row in actual] == [None] + [row.at for row in actual[:-1]]
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip(ordered_suffixes, ordered_suffixes[1:])
    ]
    assert [row.lcp for row in actual] == [0, *lcp_lengths]


@pytest.mark.parametrize("min_lines, min_chars", [(2, 50), (4, 65)])
def test_matches_brute_force(spark, limit_groups, min_lines, min_chars):
    limit_groups(30)
    rng = random.Random(min_lines)
    choices = ["a", "a", "a", "b", " b\r", "ccc", "", LONG_LINE]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*choices, f"{doc_id} {i}"]) for i in range(doc_id % 14)
            ),
        )
        for doc_id in rng.sample(range(200), 45)
    ]
    rows += [(300 + index, text) for index, (_, text) in enumerate(rows[:5])]
    actual = dedup_lines(
        documents(spark, rows), min_lines=min_lines, min_chars=min_chars
    ).collect()
    assert {
        row.doc_id: (row.text, list(map(tuple, row.repeats))) for row in actual
    } == brute_force_line_dedup(rows, min_lines, min_chars)


def test_removes_short_boilerplate_and_keeps_incidental_repeats(spark):
    # The pages are synthetic test data.
    pages = [
        (i, f"Sign in\ntop {i}\nThe.\nend {i}\nAll rights reserved.") for i in range(3)
    ]
    below_threshold_rows = [
        (3, "I agree.\nx\nI agree.\ny\nI agree."),
        *[(4, "I agree.")] * 3,
    ]
    actual = dedup_lines(documents(spark, pages + below_threshold_rows)).collect()
    deduped_pages = [(i, f"top {i}\nThe.\nend {i}") for i in (1, 2)]
    assert sorted(row[:2] for row in actual) == [
        pages[0],
        *deduped_pages,
        *below_threshold_rows,
    ]
    assert [row.repeats for row in actual if row.doc_id < 3] == [[(0, 1), (4, 1)]] * 3


def test_handles_edge_case_rows(spark):
    large_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, "a\nb\nown"),
        (1, "a\nb\nown"),
        (2, None),
        (3, ""),
        (4, "\n \n"),
        (5, "a\n\nb\n"),
        (6, f"{large_text}\na\nb\nend"),
        (None, "first\na\nb", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    actual = sorted(deduped_df.collect(), key=lambda row: row.doc_id or 0)
    assert deduped_df.columns == docs.columns
    assert all(row[name] == "extra" for row in actual for name in CONFLICTING_COLUMNS)
    assert [row[:2] for row in actual] == [
        (None, "first"),
        *rows[:5],
        (6, f"{large_text}\nend"),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
