"""Queries that run each operator on full tables, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.cross_entropy import cross_entropy_difference
from matchlytics.llm.embedding_dedup import cluster_duplicate_embeddings
from matchlytics.llm.language import fit_language_filters, identify_languages
from matchlytics.llm.lexical_index import build_index
from matchlytics.llm.lexical_search import search
from matchlytics.llm.licenses import scan_licenses
from matchlytics.llm.line_dedup import dedup_lines
from matchlytics.llm.mixing import MixtureConfig, mix_sources, word_tokens
from matchlytics.llm.near_dedup import cluster_near_duplicates
from matchlytics.llm.neighbours import nearest_neighbours
from matchlytics.llm.packing import pack_documents
from matchlytics.llm.token_store import read_token_store, write_token_store
from matchlytics.llm.toxicity import fit_knn_classifier, score_toxicity
from matchlytics.scaling.joins import broadcast_if_small
from matchlytics.sources.scratch import new_scratch_path, materialize_and_cleanup
from matchlytics.sources.tables import scan_table, table_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
END_OF_STORED_DOCUMENT = 2
TOXIC_FROM = 0.3

# The training mixture. The first ten sources and any new ones default to the web domain.
RECIPE = MixtureConfig(
    domains={
        f"src{index}": "books" if index < 16 else "science" for index in range(10, 20)
    },
    domain_weights={"web": 5, "books": 3, "science": 2},
    lang_weights={"en": 3},
    max_epochs=2,
    seed=42,
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return scan_table(spark, table_path(data_dir, table_name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences; return each chunk with its token ids and CRC-32."""
    return pack_documents(
        docs, tokenizer_file(tokenizer_dir), end_id=END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(read(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted without the ``held_out`` third."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the duplicate spans."""
    return dedup_lines(read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and labels found in each document.

    ``score`` is 1 if a phrase names a license, and otherwise the highest template coverage.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    n_phrases = F.size("phrases").cast("long")
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_phrases.alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.greatest((n_phrases > 0).cast("double"), F.array_max("spans.coverage")).alias(
            "score"
        ),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture using ``RECIPE``, with one row per document occurrence."""
    docs = read(spark, data_dir, "documents")
    return mix_sources(docs, RECIPE).select(
        "doc_id",
        "epoch",
        RECIPE.leaf()[0].alias("domain"),
        "lang",
        "source",
        word_tokens().alias("n_tokens"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), 20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability, training without the ``held_out`` quarter."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    classifier = fit_knn_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "evidence"
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled as high quality."""
    positives = read(spark, data_dir, "labels").filter(F.col("quality") == 1)
    labels = broadcast_if_small(
        positives.select("doc_id", "quality").distinct(), positives.count()
    )
    docs = (
        read(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(labels, "doc_id", "left")
    )
    return cross_entropy_difference(docs, F.col("quality") == 1)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.9."""
    return cluster_duplicate_embeddings(read(spark, data_dir, "embeddings"), 0.9)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    return materialize_and_cleanup(spark, lambda: search(build_index(docs), items, 10))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum."""
    docs = read(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(docs, path, tokenizer_file(), end_id=END_OF_STORED_DOCUMENT)
    stored_docs = read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
