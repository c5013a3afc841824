"""From raw documents to packed training sequences.

Each stage consumes the full output of the previous stage, and its result is materialized as Parquet
in the shared checkpoint directory before the next stage starts. All stages except the last preserve
the input columns, including any extra columns regardless of name. Every stage processes texts
without truncation, returns an empty result for empty input, and sorts null ids last.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.language import fit_language_filters, filter_by_language_score
from matchlytics.llm.line_dedup import drop_repeated_lines
from matchlytics.llm.mixing import mix_sources
from matchlytics.llm.near_dedup import drop_near_duplicates
from matchlytics.llm.queries import RECIPE, packed_pieces, read
from matchlytics.llm.remnants import drop_remnants
from matchlytics.session import build_session
from matchlytics.sources import folders
from matchlytics.sources.scratch import materialize_and_cleanup
from matchlytics.sources.tables import table_path

# Mixing runs right after deduplication, so cap it at one epoch to avoid reintroducing duplicates.
SINGLE_EPOCH = replace(RECIPE, share=0.75, max_epochs=1)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language and set ``lang`` to the detected language.

    Null and empty texts are dropped, a null ``lang`` is filled in, and ties resolve to the language
    that sorts first. Duplicate rows are all kept or all dropped. The filters are fitted on the same
    texts they score, so an n-gram must occur at least twice to count.
    """
    return filter_by_language_score(docs, fit_language_filters(docs, min_count=2))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of lines, drop documents emptied as a result, and recompute ``n_chars``.

    Each span is kept in the document with the lowest id. Texts that were already null or empty pass
    through unchanged. Duplicate rows have the same lines removed.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are compared on their current text and, if ``sf_dir`` has a ``documents`` table, on
    their original text before line deduplication. Duplicate rows collapse to one, and all null and
    empty texts count as a single cluster.
    """
    if folders.exists(spark, table_path(sf_dir, "documents")):
        docs = materialize_and_cleanup(
            spark, partial(drop_remnants, docs, read(spark, sf_dir, "documents"))
        )
    return drop_near_duplicates(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 75% of the tokens, matching the recipe's weights as closely as the available data allows.

    A null language or source is treated as its own category, and a null or empty text counts as one
    token. Duplicate rows tie in the seeded ordering, so they are all selected or all dropped.
    """
    return mix_sources(docs, SINGLE_EPOCH, epoch=None)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks into sequences of 2048 token ids.

    A null or empty text yields only the EOS token, long texts are split into multiple chunks, and
    each duplicate row is packed separately. Chunks of equal length are packed in input order.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", fresh_lines),
    ("near_dedup", one_of_each_class),
    ("mixing", target_mixture),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""

    def run_stages() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_cleanup(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
