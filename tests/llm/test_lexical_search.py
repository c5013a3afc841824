"""Test BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from matchlytics.llm import queries, queries_sql
from matchlytics.llm.accumulators import Accumulators, Postings
from matchlytics.llm.lexical_index import build_index, combine_indexes, open_index
from matchlytics.llm.lexical_search import Bm25, search
from matchlytics.scaling import joins
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

ITEMS_SCHEMA = "item_id string, text string"


def brute_force_ranking(docs, items, k, k1=8, b=75):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [(doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)]
    n_terms = sum(term_freq.total() for _, term_freq in corpus)
    doc_freq = Counter(term for _, term_freq in corpus for term in term_freq)
    for item_id, text in set(items):
        query_terms, scored = count_terms(text), []
        for doc_id, term_freq in corpus:
            length_norm = 100 - b + b * term_freq.total() * len(corpus) // n_terms
            score = 0
            for term in query_terms.keys() & term_freq.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
                )
                impact = (
                    10**9
                    * term_freq[term]
                    // (1000 * term_freq[term] + k1 * length_norm)
                )
                score += query_terms[term] * idf * impact
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        for rank, (negated_score, *_, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -negated_score


def test_accumulator_pruning_preserves_exact_top_k():
    rng = np.random.default_rng(0)
    rates = np.geomspace(0.005, 0.9, 60)
    impacts = rng.integers(1, 4, (60, 4000)) * (rng.random((60, 4000)) < rates[:, None])
    postings = [
        Postings(np.flatnonzero(row), row[row > 0], row.max()) for row in impacts
    ]
    weights = np.ceil(-3 * np.log(rates)).astype(int)
    accumulators = Accumulators(4000)
    n_matches = 0
    for _ in range(300):
        terms = np.sort(rng.choice(60, rng.integers(1, 7), replace=False))
        expected = weights[terms] @ impacts[terms]
        top_docs = np.argsort(-expected, kind="stable")[
            : min(10, np.count_nonzero(expected))
        ]
        docs, scores = accumulators.top(
            [(weights[term], postings[term]) for term in terms], 10
        )
        assert (docs.tolist(), scores.tolist()) == (
            top_docs.tolist(),
            expected[top_docs].tolist(),
        )
        n_matches += np.count_nonzero(expected)
    assert accumulators.created < n_matches / 3


def test_document_that_can_only_tie_is_not_pruned():
    rare, common = (Postings(np.array([doc]), np.array([5]), 5) for doc in (1, 0))
    assert Accumulators(2).top([(1, rare), (1, common)], 1)[0].tolist() == [0]


def test_benchmark_matches_equal_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = db.sql(queries_sql.BENCHMARK_MATCHES).to_arrow_table()
    result = queries.benchmark_matches(spark, data_dir).toArrow()
    assert result.schema.types == expected.schema.types and len(result) == 400
    assert_same_rows(result, expected)


@pytest.mark.parametrize("split", [False, True])
def test_handles_edge_case_rows_regardless_of_segmentation(
    spark, tmp_path, monkeypatch, limit_groups, split
):
    docs = [
        (500 - i, f"The {generate_text(i % 150, 5 + i % 30, 300)}") for i in range(400)
    ]
    docs += [(1, None), (2, ""), (3, "?!"), (4, "Ünï ÜNÏ_x 42"), (4, "Ünï ÜNÏ_x 42")]
    docs += [(None, "Ünï ÜNÏ_x 42"), (-5, generate_text(7, 200_000, 50_000))]
    items = [(f"q{i}", generate_text(1000 + i, 1 + i, 300)) for i in range(25)]
    items += [("none", None), ("empty", ""), ("unknown", "zzz"), ("common", "the THE")]
    items += [(None, "Ünï 42 42"), ("twice", "x"), ("twice", "x"), ("twice", "w7")]
    items += [("long", generate_text(3, 30_000, 60_000))]
    search_options = {"ranking": Bm25(12, 40), "block_terms": 5000} if split else {}
    if split:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
        limit_groups(50)

    path = str(tmp_path / "index")
    items_df = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    index_options = {"segment_postings": 500} if split else {}
    build_index(with_conflicting_columns(documents(spark, docs)), path, **index_options)
    index = open_index(spark, path)
    assert index.n_docs == 404 and (index.segments.count() > 2) == split
    expected = brute_force_ranking(docs, items, 7, *((12, 40) if split else ()))
    assert_same_rows(search(index, items_df, 7, **search_options), list(expected))


def test_no_documents_or_no_queries(spark):
    items = spark.createDataFrame([("q", "word")], ITEMS_SCHEMA)
    for docs in ([], [(1, None)]):
        assert search(build_index(documents(spark, docs)), items).collect() == []
    assert (
        search(build_index(documents(spark, [(1, "word")])), items.limit(0)).collect()
        == []
    )


def test_combined_indexes_rank_with_global_statistics(spark):
    # Batches differ in document length and vocabulary, so per-batch statistics would rank wrongly.
    batches = [
        [
            (3 * i + batch_id, generate_text(i, 5 + 20 * batch_id, 30 << batch_id))
            for i in range(40)
        ]
        for batch_id in range(3)
    ]
    batches += [[], [batches[0][0], (None, generate_text(0, 5, 30)), (500, None)]]
    batch_indexes = [
        build_index(documents(spark, rows), segment_postings=300) for rows in batches
    ]
    index = combine_indexes(combine_indexes(*batch_indexes[:2]), *batch_indexes[2:])
    items = [(f"q{i}", generate_text(i, 4, 30)) for i in range(20)]
    expected = brute_force_ranking([row for rows in batches for row in rows], items, 5)
    assert_same_rows(
        search(index, spark.createDataFrame(items, ITEMS_SCHEMA), 5), list(expected)
    )
