"""Tests for exact block-max search and for toxicity scoring on held-out and synthetic documents."""

from collections import Counter

import numpy as np
import pytest

from matchlytics.llm.arrays import sizes_to_offsets
from matchlytics.llm.block_max import BlockMaxIndex
from matchlytics.llm.queries import read, toxicity_scores
from matchlytics.llm.toxicity import fit_knn_classifier, score_toxicity
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_nearest_neighbors(text, examples, classifier, emphasis=4):
    """Return the top-k neighbors of ``text`` as ``(id, cosine, toxic)`` tuples.

    Each ``(id, text, toxic)`` example is ranked by cosine similarity over the full vocabulary.
    """
    doc_freq = Counter(
        word for _, doc_text, _ in examples for word in set(doc_text.split())
    )
    idf = np.log((1 + len(examples)) / np.array(list(doc_freq.values())))
    strength_by_term = dict(
        zip(classifier.terms.to_pylist(), classifier.space.strength)
    )
    strength = np.array([strength_by_term.get(word, 0) for word in doc_freq])

    def normalize(vector):
        return vector / (np.linalg.norm(vector) or 1)

    def vectorize(doc_text):
        term_freq = Counter(doc_text.split())
        counts = np.array([term_freq[word] for word in doc_freq])
        tfidf = normalize((counts > 0) * (1 + np.log(counts.clip(1))) * idf)
        return normalize(
            tfidf
            + emphasis * (strength * (counts > 0)).max() * normalize(tfidf * strength)
        )

    query = vectorize(text)
    top_k = sorted(
        (-query @ vectorize(doc_text), doc_id, toxic)
        for doc_id, doc_text, toxic in examples
    )[: classifier.k]
    return [
        (doc_id, pytest.approx(-neg_cosine), toxic)
        for neg_cosine, doc_id, toxic in top_k
        if neg_cosine
    ]


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (
        rng.random((3000, 40)) < 1 / np.arange(2, 42)
    )
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True).clip(1)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        terms, dense[rows, terms], sizes_to_offsets((dense > 0).sum(axis=1)), 4
    )
    score_results, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: score_results.append(original_score(*args)) or score_results[-1],
    )

    n_candidates = 0
    for query in dense[:200]:
        query_terms = np.flatnonzero(query)
        expected_scores = sum(
            (dense[:, term] * query[term] for term in query_terms), np.zeros(3000)
        )
        expected_ids = np.argsort(-expected_scores, kind="stable")[
            : min(10, np.count_nonzero(expected_scores))
        ]
        actual_ids, cosines = index.top(query_terms, query[query_terms], 10)
        assert (actual_ids.tolist(), cosines.tolist()) == (
            expected_ids.tolist(),
            expected_scores[expected_ids].tolist(),
        )
        n_candidates += np.count_nonzero(expected_scores)
    assert sum(len(scored_ids) for scored_ids, _ in score_results) < n_candidates / 2


@pytest.mark.parametrize("common_from", [25, 40])
def test_rare_term_cutoff_does_not_affect_results(common_from):
    rng = np.random.default_rng(1)
    dense = rng.random((5000, 40)) * (rng.random((5000, 40)) < 1 / np.arange(41, 1, -1))
    rows, terms = np.nonzero(dense)
    offsets = sizes_to_offsets((dense > 0).sum(axis=1))
    index = BlockMaxIndex(terms, dense[rows, terms], offsets, common_from=common_from)
    for query in dense[:200]:
        query_terms = np.flatnonzero(query)
        expected_scores = dense @ query
        expected_ids = np.argsort(-expected_scores, kind="stable")[
            : min(10, np.count_nonzero(expected_scores))
        ]
        actual_ids, scores = index.top(query_terms, query[query_terms], 10)
        assert (actual_ids.tolist(), scores) == (
            expected_ids.tolist(),
            pytest.approx(expected_scores[expected_ids]),
        )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = (
        toxicity_scores(spark, data_dir).where("held_out").drop("terms", "evidence")
    )
    rows = (
        scores_df.join(read(spark, data_dir, "labels"), "doc_id").toArrow().to_pandas()
    )
    assert rows.toxic[rows.predicted == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 1].mean() > 0.85
    assert rows.score.mean() == pytest.approx(rows.toxic.mean(), abs=0.02)
    assert ((rows.score - rows.toxic) ** 2).mean() < 0.03


def test_scores_and_evidence_for_edge_case_rows(spark):
    insults = ["grok", "zorp", "grok zorp"]
    examples = [
        (i, f"{generate_text(i, 30)} {insults[i % 3] * (i < 30)}") for i in range(200)
    ]
    examples += [(0, examples[0][1]), (200, None), (None, "grok", None, None)]
    label_rows = [(i, int(i < 30)) for i in range(201)] + [
        (0, 0),
        (1, None),
        (50, 7),
        (None, 1),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    classifier = fit_knn_classifier(
        with_conflicting_columns(documents(spark, examples)), labels_df
    )
    assert sorted(classifier.terms.to_pylist()) == ["grok", "zorp"]

    rows = [(1, None), (1, None), (2, ""), (3, generate_text(999, 50))]
    rows.append((None, f"{generate_text(5, 200_000)} Zorp!"))
    *clean_rows, toxic_row = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), classifier
    ).collect()
    indexed_examples = [
        (doc_id, text, doc_id < 30) for doc_id, text in examples[:200]
    ] + [(200, "", False)]
    assert [row[2:] for row in clean_rows[:3]] == [([], [])] * 3
    assert clean_rows[3][2:] == (
        [],
        brute_force_nearest_neighbors(rows[3][1], indexed_examples, classifier),
    )
    assert all(0 < row.score < 0.01 for row in clean_rows) and toxic_row.score > 0.95
    assert toxic_row.terms == ["zorp"]
    assert toxic_row.evidence == brute_force_nearest_neighbors(
        f"{generate_text(5, 200_000)} zorp", indexed_examples, classifier
    )
    assert [neighbor.toxic for neighbor in toxic_row.evidence] == [1.0] * classifier.k


def test_all_training_terms_contribute_to_scores(spark):
    # The insults are synthetic. "snib" is too rare to be selected as a toxicity indicator term.
    insults = ["blarg grok vump zorp"] * 20 + ["snib"] * 2 + [""] * 178
    examples = [
        (i, f"{generate_text(i, 30)} {insult}") for i, insult in enumerate(insults)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i < 22)) for i in range(200)], LABELS_SCHEMA
    )
    classifier = fit_knn_classifier(documents(spark, examples), labels_df)
    docs = documents(spark, [(1, "zorp"), (2, "snib"), (3, "")])
    indicator_row, rare_term_row, empty_row = score_toxicity(docs, classifier).collect()
    assert indicator_row.terms == ["zorp"] and indicator_row.score > 0.5
    assert sorted(neighbor.doc_id for neighbor in rare_term_row.evidence) == [20, 21]
    assert rare_term_row.terms == [] and rare_term_row.score > empty_row.score


def brute_force_vote(neighbors, base_rate):
    """Compute log-odds from ``(cosine, toxic)`` pairs, with a base-rate prior of weight 0.5."""
    votes = np.array([1 - base_rate, base_rate]) / 2
    for cosine, toxic in neighbors:
        votes[int(toxic)] += cosine**2 / (1.05 - cosine)
    return np.log(votes[1] / votes[0])


@pytest.mark.parametrize("emphasis", [0, 4])
def test_scores_match_independently_fitted_brute_force_model(spark, emphasis):
    # The insult is synthetic. One example with it is labeled clean, and one without it toxic.
    examples = [
        f"{generate_text(i, 12, 300)} {'grok' * (0 < i <= 14)}" for i in range(70)
    ]
    is_toxic = np.arange(70) < 14
    texts = [f"{generate_text(100 + i, 20, 300)} {'grok' * (i % 2)}" for i in range(10)]
    vocabulary = sorted({word for text in examples for word in text.split()})
    counts = np.array(
        [[text.split().count(word) for word in vocabulary] for text in examples + texts]
    )

    def normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-300)

    n = (counts[:70] > 0).sum(axis=0)
    n_toxic = (counts[:14] > 0).sum(axis=0)
    z = 2.33
    wilson_lower = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    lift = (wilson_lower - 0.2) / 0.8
    strengths = (counts > 0) * (lift > 0.25) * lift**2
    tfidf = normalize((counts > 0) * (1 + np.log(counts.clip(1))) * np.log(71 / n))
    vectors = normalize(
        tfidf + emphasis * strengths.max(axis=1)[:, None] * normalize(tfidf * strengths)
    )
    cosines = vectors @ vectors[:70].T * (1 - np.eye(80, 70))
    neighbor_ids = np.argsort(-cosines, axis=1)[:, :5]
    no_indicator_mask = ~strengths[:70].any(axis=1)
    base_rate = (is_toxic[no_indicator_mask].sum() + 0.5) / (
        no_indicator_mask.sum() + 1
    )
    evidence = (
        zip(doc_cosines[ids], is_toxic[ids])
        for doc_cosines, ids in zip(cosines, neighbor_ids)
    )
    log_odds = np.array(
        [brute_force_vote(neighbors, base_rate) for neighbors in evidence]
    )
    design_matrix = np.column_stack([log_odds[:70].round(2), np.ones(70)])
    coefficients = np.array([1.0, 0.0])
    for _ in range(20_000):
        residuals = is_toxic - 1 / (1 + np.exp(-design_matrix @ coefficients))
        coefficients += 0.002 * (design_matrix.T @ residuals + [1, 0] - coefficients)

    labels_df = spark.createDataFrame(
        [(i, int(i < 14)) for i in range(70)], LABELS_SCHEMA
    )
    classifier = fit_knn_classifier(
        documents(spark, enumerate(examples)), labels_df, k=5, emphasis=emphasis
    )
    for row in score_toxicity(
        documents(spark, enumerate(texts, 70)), classifier
    ).collect():
        doc_id, (slope, intercept) = row.doc_id, coefficients
        assert [neighbor.doc_id for neighbor in row.evidence] == neighbor_ids[
            doc_id
        ].tolist()
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            cosines[doc_id, neighbor_ids[doc_id]]
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-slope * log_odds[doc_id] - intercept)), 1e-4
        )


def test_breaks_ties_by_id_and_broadcasts_index_once(spark, monkeypatch):
    # All three have a cosine similarity of exactly 0.5 to the query; the longest is indexed last.
    examples = [(9, "a"), (7, "b"), (3, "c d e f")]
    labels_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id, _ in examples], LABELS_SCHEMA
    )
    classifier = fit_knn_classifier(documents(spark, examples), labels_df, k=2)
    monkeypatch.delattr("matchlytics.llm.toxicity.share")
    [row] = score_toxicity(documents(spark, [(1, "a b c d")]), classifier).collect()
    assert row.evidence == [(3, 0.5, 0.0), (7, 0.5, 0.0)]


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    classifier = fit_knn_classifier(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, [(1, "text")]), classifier).collect() == [
        (1, 0.5, [], [])
    ]
    assert score_toxicity(empty_df, classifier).collect() == []
