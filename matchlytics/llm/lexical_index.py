"""An inverted index over full document texts, stored as Parquet in document-partitioned segments.

Each task indexes the documents it reads, so building requires no shuffle. A segment contains all
terms of its documents and can be searched independently. Posting list length is bounded by the
segment size, even for very frequent terms. No corpus-wide statistics are stored, so new documents
can be indexed separately and searched together with existing ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlytics.llm.arrays import sizes_to_offsets, lists
from matchlytics.llm.text import iter_text_slices, split_ascii_words, sanitized_text
from matchlytics.sources.scratch import new_scratch_path

# Rows with a term are posting lists: ``docs`` holds delta-encoded document numbers and ``counts``
# holds term frequencies. Each segment also has one row of document metadata, with a null term.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "n_uses": pa.int64(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_SEGMENT_BITS = 24
_LISTS_PER_BATCH = 20_000


@dataclass(frozen=True)
class LexicalIndex:
    """The index tables, the number of documents with at least one term, and the total token count.

    ``postings`` has ``segment``, ``term``, ``n_docs``, ``docs`` and ``counts``. ``segments`` has
    the ``doc_ids`` and ``lengths`` of each segment's documents, which are numbered in that order.
    """

    postings: DataFrame
    segments: DataFrame
    n_docs: int
    n_terms: int


class TermCounts(NamedTuple):
    """Sparse term frequencies: ``vocabulary[term[i]]`` occurs ``count[i]`` times in ``text[i]``.

    ``lengths`` holds the token count of each text.
    """

    vocabulary: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text, lowercasing A-Z and splitting on non-alphanumeric ASCII."""
    words = split_ascii_words(texts)
    pairs, counts = np.unique(words.owners() << 32 | words.codes, return_counts=True)
    columns = pairs >> 32, pairs & 0xFFFFFFFF, counts, np.diff(words.bounds)
    return TermCounts(
        words.vocabulary, *(column.astype(np.int32) for column in columns)
    )


def build_index(
    docs: DataFrame, path: str | None = None, *, segment_postings: int = 1_500_000
) -> LexicalIndex:
    """Build an inverted index at ``path``, which must not exist and defaults to a scratch path.

    Each task holds one segment of about ``segment_postings`` (document, term) pairs in memory; a
    single text is never split. Null and empty texts have no terms and are not indexed. Duplicate
    rows are indexed as separate documents, and null ids are kept. Other columns are ignored.
    """
    path = path or new_scratch_path(docs.sparkSession, "index")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_no, (partition_id, doc_ids, term_counts) in enumerate(
            _iter_segments(batches, segment_postings)
        ):
            yield from _segment_rows(
                partition_id << _SEGMENT_BITS | segment_no, doc_ids, term_counts
            )

    input_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("part"),
    )
    input_df.mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index that ``build_index`` wrote to ``path``."""
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    segments = reader.parquet(path).where("term IS NULL")
    n_docs, n_terms = segments.agg(F.sum("n_docs"), F.sum("n_uses")).first()
    return LexicalIndex(
        reader.parquet(path).where("term IS NOT NULL").drop("n_uses", "doc_ids"),
        segments.selectExpr("segment", "doc_ids", "counts AS lengths"),
        n_docs or 0,
        n_terms or 0,
    )


def combine_indexes(first: LexicalIndex, *others: LexicalIndex) -> LexicalIndex:
    """Union indexes into one that ranks exactly like a single index of all their documents.

    Postings are not rewritten. A document present in two indexes counts twice, like a duplicate row.
    """
    indexes = [first, *others]

    def union_segments(tables: Iterable[DataFrame]) -> DataFrame:
        base_segment_id = F.col("segment") * len(indexes)
        renumbered = (
            table.withColumn("segment", base_segment_id + i)
            for i, table in enumerate(tables)
        )
        return reduce(DataFrame.unionByName, renumbered)

    return LexicalIndex(
        union_segments(index.postings for index in indexes),
        union_segments(index.segments for index in indexes),
        sum(index.n_docs for index in indexes),
        sum(index.n_terms for index in indexes),
    )


def document_numbers(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the delta-encoded ``docs`` of concatenated posting lists into document numbers."""
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)


def _iter_segments(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[tuple[int, pa.Array, list[TermCounts]]]:
    """Group rows into segments and yield each one's partition id, document ids and term counts."""
    doc_ids, term_counts, size = [], [], 0
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in iter_text_slices(batch["text"])):
            doc_ids.append(pa.concat_arrays([rows["doc_id"]]))
            term_counts.append(count_terms(rows["text"]))
            size += len(term_counts[-1].term) + len(rows)
            if size >= target_size:
                yield rows["part"][0].as_py(), pa.concat_arrays(doc_ids), term_counts
                doc_ids, term_counts, size = [], [], 0
    if term_counts:
        yield rows["part"][0].as_py(), pa.concat_arrays(doc_ids), term_counts


def _segment_rows(
    segment_id: int, doc_ids: pa.Array, term_counts: list[TermCounts]
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's metadata row, followed by its posting lists.

    Documents are numbered by ascending id, nulls last, so numbers and ids break ties the same way.
    """
    lengths = np.concatenate([chunk.lengths for chunk in term_counts])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    id_order = id_order[lengths[id_order] > 0]
    if not len(id_order):
        return
    metadata_offsets = [0, len(id_order)]
    metadata = [
        [None],
        lists(lengths[id_order], metadata_offsets),
        lists(doc_ids.take(id_order), metadata_offsets),
    ]
    yield pa.record_batch(
        [[segment_id], [None], [len(id_order)], [lengths.sum()], *metadata],
        _INDEX_SCHEMA,
    )

    doc_numbers = np.zeros(len(lengths), np.int64)
    doc_numbers[id_order] = np.arange(len(id_order))
    terms = pa.concat_arrays(
        [chunk.vocabulary for chunk in term_counts]
    ).dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    term_offsets = sizes_to_offsets([len(chunk.vocabulary) for chunk in term_counts])
    text_offsets = sizes_to_offsets([len(chunk.lengths) for chunk in term_counts])
    keys = np.concatenate(
        [
            term_ids[term_offset + chunk.term] << 32
            | doc_numbers[text_offset + chunk.text]
            for chunk, term_offset, text_offset in zip(
                term_counts, term_offsets, text_offsets
            )
        ]
    )
    counts = np.concatenate([chunk.count for chunk in term_counts])[np.argsort(keys)]
    keys.sort()
    sizes = np.bincount(keys >> 32)
    docs = (keys & 0xFFFFFFFF).astype(np.int32)
    offsets = sizes_to_offsets(sizes)
    deltas = np.diff(docs, prepend=np.int32(0))
    deltas[offsets[:-1]] = docs[offsets[:-1]]
    scalar_cols = [
        np.full(len(sizes), segment_id),
        terms.dictionary,
        sizes,
        pa.nulls(len(sizes), "int64"),
    ]
    list_cols = [
        lists(deltas, offsets),
        lists(counts, offsets),
        pa.nulls(len(sizes), _INDEX_SCHEMA.types[-1]),
    ]
    yield from pa.table([*scalar_cols, *list_cols], _INDEX_SCHEMA).to_batches(
        _LISTS_PER_BATCH
    )
