"""Test cross-entropy differences against reference n-gram models built from per-document counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlytics.llm.cross_entropy import NgramSettings, cross_entropy_difference
from matchlytics.llm.queries import quality_likeness, read
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def extract_ngrams(tokens):
    """Count the 0- to 3-grams ending at each token, left-padding with an end-of-sequence marker."""
    padded = ["</s>", *tokens]
    ends = range(2, len(padded) + 1)
    return Counter(
        tuple(padded[end - n : end]) for end in ends for n in range(min(end, 3) + 1)
    )


def loss(tokens, counts, vocab_size, order):
    padded, bits = ["</s>", *tokens], 0.0
    for end in range(2, len(padded) + 1):
        probability = (counts[padded[end - 1],] + 0.5) / (counts[()] + 0.5 * vocab_size)
        for n in range(2, min(order, end) + 1):
            ngram = tuple(padded[end - n : end])
            if context_count := counts[ngram[:-1]]:
                weight = 0.7 * context_count / (context_count + 100)
                probability = (
                    weight * counts[ngram] / context_count + (1 - weight) * probability
                )
        bits -= math.log2(probability)
    return bits / len(tokens)


@pytest.mark.parametrize("order, fan_in", [(2, 1000), (3, 1000), (3, 3)])
def test_matches_brute_force_with_edge_case_rows(spark, order, fan_in):
    rows = [
        (i, generate_text(i, i % 30, 10 if i % 2 else 60), "en", str(i % 2))
        for i in range(150)
    ]
    rows += [rows[5], (200, None, None, "1"), (None, "w1 w2", "en", None)]
    rows.append((201, generate_text(0, 50_000, 80)))
    words = [(row[1] or "").split() for row in rows]
    target_mask = [row[3:] == ("1",) for row in rows]
    word_counts = Counter(
        word for doc, is_target in zip(words, target_mask) if is_target for word in doc
    )
    vocab = {word for word, count in word_counts.items() if count >= 2}
    tokens = [
        [*(word if word in vocab else "<unk>" for word in doc), "</s>"] for doc in words
    ]
    counts = [extract_ngrams(doc_tokens) for doc_tokens in tokens]
    background = sum(counts, Counter())
    target = sum(
        (doc_counts for doc_counts, is_target in zip(counts, target_mask) if is_target),
        Counter(),
    )

    expected = []
    for row, doc_tokens, doc_counts, is_target in zip(
        rows, tokens, counts, target_mask
    ):
        models = target - doc_counts if is_target else target, background - doc_counts
        target_loss, background_loss = (
            loss(doc_tokens, model, len(vocab) + 2, order) for model in models
        )
        expected.append(
            (
                row[0],
                len(doc_tokens),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    settings = NgramSettings(
        order, chunk_bytes=1000, shard_entries=20_000, fan_in=fan_in
    )
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        cross_entropy_difference(docs, F.col("source") == "1", settings), expected
    )


def test_word_seen_twice_stays_in_vocabulary_of_large_target(spark):
    texts = ["a " * 2_100_000, "rare a rare once", "a rare", "a unseen"]
    vocab = {"a": "a", "rare": "rare"}
    tokens = [
        [*(vocab.get(word, "<unk>") for word in text.split()), "</s>"] for text in texts
    ]
    counts = [extract_ngrams(doc_tokens) for doc_tokens in tokens]
    target = counts[0] + counts[1]
    background = sum(counts, Counter())

    expected = []
    for i in (2, 3):
        target_loss, background_loss = (
            loss(tokens[i], model, 4, 2) for model in (target, background - counts[i])
        )
        expected.append(
            (i, 3, target_loss, background_loss, target_loss - background_loss)
        )
    scored = cross_entropy_difference(
        documents(spark, enumerate(texts)), F.col("doc_id") < 2
    )
    assert_same_rows(scored.where("doc_id >= 2"), expected)


def test_unlabelled_documents_similar_to_target_score_lowest(spark):
    target_text = " ".join(f"w{i % 20}" for i in range(100))
    rows = [
        (i, target_text if i < 30 else generate_text(i, 100, 20)) for i in range(100)
    ]
    scored = cross_entropy_difference(
        documents(spark, rows), F.col("doc_id") < 20
    ).collect()
    assert all((row.score < 0) == (row.doc_id < 30) for row in scored)


def test_sample_documents_labelled_good_score_lower(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = quality_likeness(spark, data_dir).join(
        read(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = scored.toArrow().to_pandas()
    good_scores, bad_scores = (
        rows.score[rows.quality == label].to_numpy() for label in (1, 0)
    )
    assert len(rows) == 10_000 and rows.score.notna().all()
    assert (good_scores[:, None] < bad_scores).mean() > 0.6


def test_empty_target_and_empty_input(spark):
    without_target = cross_entropy_difference(
        documents(spark, [(1, "a b")]), F.lit(None)
    )
    assert without_target.collect() == [(1, 3, 1.0, 1.0, 0.0)]
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).collect() == []
