"""Tests for periodic run detection and the number-theoretic transform against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlytics.llm import ntt, periodic
from matchlytics.llm.periodic import collapse_periodic_runs, find_runs, periodic_runs
from matchlytics.llm.text import split_on_whitespace
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def brute_force_runs(words, min_length=12):
    """Find ``(start, length, period)`` runs by checking every period at every position."""
    period_by_span = {}
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        match_mask = np.pad(codes[period:] == codes[:-period], 1)
        for start, stop in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, 2 * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def brute_force_collapse(words, runs, separator=" "):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return separator.join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def assert_matches_brute_force(texts, min_length=12):
    reports = periodic._build_report(
        pa.array(map(" ".join, texts), pa.string()), min_length
    )
    for words, report in zip(texts, reports.to_pylist(), strict=True):
        runs = brute_force_runs(list(words), min_length)
        assert [tuple(run.values()) for run in report["runs"]] == runs
        assert report["collapsed"] == brute_force_collapse(words, runs)


NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=5),
    lambda inner: st.builds(
        lambda a, n, b: (a * n + b)[:400], inner, st.integers(1, 9), inner
    ),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=4),
    st.sampled_from([2, 3, 5, 12, 13, 30]),
)
def test_nested_and_overlapping_runs(texts, min_length):
    assert_matches_brute_force([*texts, texts[-1]], min_length)


@settings(max_examples=200, deadline=None)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=4), st.integers())
def test_collapse_preserves_surrounding_whitespace(texts, seed):
    rng = random.Random(seed)
    separators = [" ", "\n\n", "\t", "\r\n  ", "\v", "\f"]
    # Only ASCII whitespace separates words; these words include other kinds of whitespace.
    vocabulary = {"a": "é", "b": "b\xa0b", "c": "\x1c"}
    input_texts, expected = [], []
    for words in texts:
        fragments = [rng.choice(separators) + vocabulary[word] for word in words]
        runs = brute_force_runs(list(words), 4)
        suffix = rng.choice(["", *separators])
        input_texts.append("".join(fragments) + suffix)
        expected.append(
            brute_force_collapse(fragments, runs, "") + suffix if runs else None
        )
    assert periodic._collapse_texts(pa.array(input_texts), 4).to_pylist() == expected


def test_collapse_only_modifies_texts_with_periodic_runs(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"  {generate_text(1, 50_000)}\n\nend\n"),
    ]
    periodic_rows = [(5, "Title\n\n" + "  go on\n" * 9 + "End\n")] * 2 + [
        (None, "ha " * 200_000)
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + periodic_rows))
    collapsed_df = collapse_periodic_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert collapsed_df.drop("text").collect() == docs.drop("text").collect()
    collapsed_rows = [(5, "Title\n\n  go on\nEnd\n")] * 2 + [(None, "ha ")]
    assert (
        collapsed_df.select("doc_id", "text").collect() == clean_rows + collapsed_rows
    )
    assert collapse_periodic_runs(documents(spark, [])).collect() == []

    # Synthetic text that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert (
        collapse_periodic_runs(invalid_utf8_df).selectExpr("hex(text)").first()[0]
        == "61FF62"
    )


def test_texts_with_many_tandem_repeats_match_brute_force():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[number.bit_count() % 2] for number in range(2048))
    random_binary = "".join(random.Random(0).choices("ab", k=2000))
    assert_matches_brute_force(
        [fibonacci[-1], thue_morse, random_binary, "ab" * 300 + "a" + "ab" * 300]
    )
    assert_matches_brute_force(
        [("a" * 100 + "b") * 7, ("abc" * 40 + "ab") * 5 + "abc" * 90]
    )


@pytest.mark.parametrize("period", [1, 5, 6, 7, 14, 15, 30, 31, 62, 63, 64, 255])
def test_finds_minimum_length_run_at_every_alignment(period):
    length = max(12, 2 * period)
    run = [f"w{i % period}" for i in range(length)]
    texts = [[f"x{i}" for i in range(offset)] + run for offset in range(period + 2)]
    assert_matches_brute_force([*texts[:20], run[:-1]])
    actual = find_runs(split_on_whitespace(pa.array(map(" ".join, texts))), 12)
    assert (actual.stop - actual.start).tolist() == [length] * len(texts)


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime, root = ntt._FIELDS[0]
    pattern = np.array([[0], [7]])
    window = np.array([[prime], [7], [0], [7], [2**32 - 1]])
    sums = ntt.squared_differences(
        pattern.astype("u8"), window.astype("u8"), prime, root
    )
    exact_sums = [prime**2, 98, 0, 49 + (2**32 - 8) ** 2]
    assert sums.ravel().tolist() == [total % prime for total in exact_sums]
    assert ntt.find_occurrences(pattern, window)[0].tolist() == [2]


def test_handles_edge_case_rows(spark):
    repeat_unit = generate_text(1, 70_000)
    rows = [
        (1, None),
        (1, None),
        (2, " \t\r\n"),
        (None, "Say\x0b" + "ça va\nbien " * 6 + "ça va Bien"),
        (3, "ha " * 200_000),
        (4, f"start {repeat_unit} {repeat_unit} {repeat_unit}"),
    ]
    assert periodic_runs(
        with_conflicting_columns(documents(spark, rows))
    ).collect() == [
        (1, 0, [], ""),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (None, 15, [(1, 13, 2)], "Say ça va bien Bien"),
        (3, 200_000, [(0, 200_000, 1)], "ha"),
        (4, 210_001, [(1, 210_000, 70_000)], f"start {repeat_unit}"),
    ]
    assert periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(documents(spark, []), min_length=1)
