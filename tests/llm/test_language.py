"""Test language identification on held-out documents, and its false-positive correction."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from matchlytics.llm import language
from matchlytics.llm.language import (
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from matchlytics.llm.queries import document_languages, read
from tests.llm.corpus import documents, with_conflicting_columns

# Eleven synthetic languages, so that the language bitmask spans two bytes.
ALPHABETS = dict(
    zip("ABCDEFGHIJK", "abc def ghi jkl mno pqr stu vwx αβγ где 日本語".split())
)


def generate_alphabet_text(alphabet, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (1, generate_alphabet_text(letters, 2000), lang)
        for lang, letters in ALPHABETS.items()
    ]
    rows += [
        (2, None, "A"),
        (3, "yz", None),
        (4, "123", "none"),
        (5, rows[0][1], "twin of A"),
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def filters(labelled):
    return fit_language_filters(labelled)


def test_held_out_documents_are_identified(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions = document_languages(spark, data_dir).join(
        read(spark, data_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 280 < len(held_out) < 390
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.99 * len(held_out)
    assert all(0.25 < row.score <= 1 for row in held_out)


def ngrams_of(text):
    padded = [f" {word} " for word in text.split()]
    ngrams = [
        word[i : i + n]
        for word in padded
        for n in (3, 5)
        for i in range(len(word) - n + 1)
    ]
    return [*text.replace(" ", ""), *ngrams]


@pytest.mark.parametrize("min_count", [1, 2])
def test_predictions_match_exact_ngram_sets(spark, monkeypatch, min_count):
    alphabets = {"A": "abcdef", "B": "cdefgh", "C": "aaabeéhi"}
    rows = [
        (i, generate_alphabet_text(letters, 30, i), lang)
        for lang, letters in alphabets.items()
        for i in range(20 if lang == "C" else 8)
    ]
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        counts_by_lang[lang].update(ngrams_of(text))
    frequencies = [
        Counter(
            {ngram: n / counts.total() for ngram, n in counts.items() if n >= min_count}
        )
        for counts in counts_by_lang.values()
    ]
    max_freq = frequencies[0] | frequencies[1] | frequencies[2]
    ngram_sets = [
        {ngram for ngram in freq if freq[ngram] >= max_freq[ngram] / 4}
        for freq in frequencies
    ]

    monkeypatch.setattr(language, "_SLOTS_PER_NGRAM", 3000)
    filters = fit_language_filters(documents(spark, rows), min_count=min_count)
    texts = [
        generate_alphabet_text("abcdeéfghi"[i % 5 :], 1 + i % 9, 100 + i)
        for i in range(60)
    ]
    predictions = identify_languages(
        documents(spark, enumerate(texts)), filters
    ).collect()
    for ngrams, row in zip(map(ngrams_of, texts), predictions, strict=True):
        coverage = [
            sum(ngram in ngram_set for ngram in ngrams) / len(ngrams)
            for ngram_set in ngram_sets
        ]
        second_best, best = sorted(coverage)[-2:]
        assert coverage["ABC".index(row.lang_pred)] == best
        assert (row.score, row.margin) == pytest.approx(
            (best, best - second_best), abs=1e-6
        )
    assert (
        len(filters.slots) > 1 << 20
        and len({row.lang_pred for row in predictions}) == 3
    )


def test_rare_ngram_is_retained_in_large_training_corpus(spark):
    rows = [(1, "xyz", "A"), (2, "abc " * 500_000, "A"), (3, "def", "B")]
    [prediction] = (
        fit_language_filters(documents(spark, rows))
        .identify(pa.array(["xyz"]))
        .to_pylist()
    )
    assert (prediction["lang_pred"], prediction["score"]) == ("A", pytest.approx(1))


def test_only_languages_exceeding_max_rows_are_downsampled(spark):
    letters = [chr(0x4E00 + i) for i in range(1000)]
    rows = [(i, letter, "A" if i >= 20 else "B") for i, letter in enumerate(letters)]
    filters = fit_language_filters(documents(spark, rows), max_rows=100)
    sampled_count, full_count = (filters.coverage(pa.array(letters))[0] > 0.9).sum(
        axis=0
    )
    assert 70 < sampled_count < 130 and full_count == 20


def test_undersized_filters_are_corrected_for_false_positives(labelled, filters):
    undersized = fit_language_filters(labelled, n_slots=1024)
    unknown_language_text = generate_alphabet_text(
        "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþāăąćĉċčďđēĕėęě", 5000
    )
    texts = pa.array([unknown_language_text, generate_alphabet_text("def", 50)])
    assert undersized.false_positive_rates.min() > 0.3
    assert undersized.coverage(texts)[0][0].mean() == pytest.approx(0, abs=0.05)
    assert undersized.identify(texts)[1]["lang_pred"].as_py() == "B"
    assert filters.coverage(texts)[0][1, 1] == pytest.approx(1)


def test_handles_edge_case_rows(spark, filters):
    expected_langs = {
        None: "und",
        "": "und",
        "12 ?! \u0301": "und",
        "A": "A",
        "ΑΒΓ!": "I",
        "日本語": "K",
    }
    expected_langs[
        f"{generate_alphabet_text('abc', 50_000)} {generate_alphabet_text('где', 100_000)}"
    ] = "J"
    rows = [*enumerate(expected_langs), (0, None), (None, "def", None, None)]
    actual = identify_languages(
        with_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    assert [row[:2] for row in actual] == [
        *enumerate(expected_langs.values()),
        (0, "und"),
        (None, "B"),
    ]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual)
    assert actual[3].margin == 0


def test_filter_drops_low_scoring_documents(spark, filters):
    docs = with_conflicting_columns(
        documents(spark, [(1, "def fed"), (2, "yz zy"), (3, None), (4, "404")])
    )
    filtered = filter_by_language_score(docs, filters)
    assert filtered.columns == docs.columns
    assert [row[:3] for row in filtered.collect()] == [(1, "def fed", "B")]


def test_empty_input(spark, filters):
    empty_docs = documents(spark, [])
    assert identify_languages(empty_docs, filters).collect() == []
    untrained = identify_languages(
        documents(spark, [(1, "abc")]), fit_language_filters(empty_docs)
    )
    assert untrained.collect() == [(1, "und", 0.0, 0.0)]
