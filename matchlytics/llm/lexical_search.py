"""Batch top-k retrieval over an inverted index, using BM25 in integer arithmetic.

Term weights are computed over the whole corpus. Queries are hashed into blocks, and each task
processes one block with the matching posting lists of one segment. It reads each query's terms
rarest first, stops creating accumulators once the remaining terms cannot raise a new document to
the k-th partial score, and keeps updating the remaining candidates. Scores are exact, so merging
the per-segment top-k results gives the exact global ranking.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.accumulators import Accumulators, Postings
from matchlytics.llm.arrays import sizes_to_offsets, flat, lists
from matchlytics.llm.lexical_index import LexicalIndex, document_numbers, count_terms
from matchlytics.llm.text import map_text_slices
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import salted_lookup
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

_TILE = ["segment", "block"]
_HIT_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 with ``k1`` in tenths and ``b`` in percent. Scores are integers scaled by
    1e9, so they do not depend on summation order.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be a percentage"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, scaled by 1e3."""
        return F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``1 - b + b * length / mean_length``, in percent."""
        relative_lengths = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency of each posting, scaled by 1e6."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    ranking: Bm25 = Bm25(),
    block_terms: int = 200_000,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are weighted by their frequency in the query. Only positive scores are returned, so a
    null or empty query produces no rows, as does an empty index. Ties are broken by ascending
    ``doc_id``, nulls last, and a document indexed twice occupies two ranks. Queries are
    deduplicated on ``item_id`` and ``text``; distinct queries are ranked separately even if their
    ids are equal or null. Other columns are ignored. Each block holds about ``block_terms``
    (query, term) pairs, but a long query is never split.
    """
    if k < 1 or block_terms < 1:
        raise ValueError("k and block_terms must be positive")
    searcher = _Searcher(ranking, index.n_docs, index.n_terms, k)

    def rank_documents() -> DataFrame:
        tokenized = materialize(_tokenize_queries(queries))
        n_pairs = tokenized.agg(F.sum(F.size("terms"))).first()[0] or 0
        n_blocks = max(1, math.ceil(n_pairs / block_terms))
        query_terms = materialize(
            _query_terms_by_block(index, tokenized, n_blocks, ranking)
        )
        matched_postings = salted_lookup(
            index.postings,
            query_terms,
            ["term"],
            uses="df",
            scatter=["segment"],
            at_most=n_pairs,
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        cogroup_inputs = matched_postings.drop("term"), index.segments.withColumn(
            "block", block_ids
        )
        postings, segments = (
            repartition_by_keys(side, _TILE).groupBy(*_TILE) for side in cogroup_inputs
        )
        hits = postings.cogroup(segments).applyInArrow(
            lambda left, right: searcher.hits(left, right), _HIT_SCHEMA
        )
        top_hits = top_n_per_group(
            hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
        )
        results = top_hits.join(tokenized.select("query", "item_id"), "query")
        return results.select("item_id", "rank", "doc_id", "score")

    return materialize_and_cleanup(queries.sparkSession, rank_documents)


def _tokenize_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries, assign each a surrogate ``query`` id, and count its ``terms``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts)
        columns = [
            term_counts.vocabulary.take(term_counts.term),
            pa.array(term_counts.count),
        ]
        offsets = np.searchsorted(term_counts.text, np.arange(len(texts) + 1))
        return lists(pa.StructArray.from_arrays(columns, ["term", "repeats"]), offsets)

    return (
        queries.select("item_id", "text")
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("query"),
            "item_id",
            map_text_slices(
                tokenize, "array<struct<term: string, repeats: int>>"
            ).alias("terms"),
        )
    )


def _query_terms_by_block(
    index: LexicalIndex, queries: DataFrame, n_blocks: int, ranking: Bm25
) -> DataFrame:
    """Return one row per block and query term with a positive weight.

    Each row has the term's document frequency (``df``), its ``weight``, and the block's queries
    that contain it (``askers``).
    """
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).cast("int").alias("block")
    query_terms = materialize(
        queries.select(block, "query", F.inline("terms"))
        .groupBy("block", "term")
        .agg(F.collect_list(F.struct("query", "repeats")).alias("askers"))
    )
    # This reads no posting lists, and counts are partially aggregated before the shuffle.
    doc_freqs = index.postings.groupBy("term").agg(F.sum("n_docs").alias("df"))
    return (
        query_terms.join(
            doc_freqs.join(query_terms.select("term"), "term", "semi"), "term"
        )
        .withColumn("weight", ranking.weight(F.col("df"), index.n_docs))
        .filter(F.col("weight") > 0)
    )


@dataclass(frozen=True)
class _Searcher:
    ranking: Bm25
    n_docs: int
    n_terms: int
    k: int

    def hits(self, matched_postings: pa.Table, segment: pa.Table) -> pa.Table:
        """Return the top-k documents in one segment for each query in one block."""
        results = [np.zeros((3, 0), np.int64)]
        doc_ids = segment["doc_ids"][0].values
        if len(matched_postings):
            matched_postings = matched_postings.sort_by("df")
            postings = self._postings(matched_postings, segment)
            accumulators = Accumulators(len(doc_ids))
            queries_by_term = matched_postings["askers"].combine_chunks()
            term_indices = queries_by_term.value_parent_indices().to_numpy()
            query_ids, term_freqs = (
                column.to_numpy() for column in queries_by_term.flatten().flatten()
            )
            weights = matched_postings["weight"].to_numpy()[term_indices] * term_freqs
            query_order = np.argsort(query_ids, kind="stable")
            for group in np.split(
                query_order, np.flatnonzero(np.diff(query_ids[query_order])) + 1
            ):
                terms = [
                    (w, postings[t])
                    for w, t in zip(
                        weights[group].tolist(), term_indices[group].tolist()
                    )
                ]
                docs, scores = accumulators.top(terms, self.k)
                results.append(
                    np.stack([np.full(len(docs), query_ids[group[0]]), docs, scores])
                )
        queries, docs, scores = np.concatenate(results, axis=1)
        return pa.table(
            {"query": queries, "doc_id": doc_ids.take(docs), "score": scores}
        )

    def _postings(
        self, matched_postings: pa.Table, segment: pa.Table
    ) -> list[Postings]:
        offsets = sizes_to_offsets(
            pc.list_value_length(matched_postings["docs"]).to_numpy()
        )
        docs = document_numbers(flat(matched_postings["docs"]), offsets)
        norms = self.ranking.length_norms(
            flat(segment["lengths"]), self.n_docs, self.n_terms
        )
        impacts = self.ranking.impacts(flat(matched_postings["counts"]), norms[docs])
        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            Postings(docs[span], impacts[span], max_impact)
            for span, max_impact in zip(spans, max_impacts)
        ]
