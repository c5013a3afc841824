"""Small test corpora. All texts and vectors are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row node digest leaf score identity lines cost vector rank epoch found a.b".split()
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark, rows, n_partitions: int = 2) -> DataFrame:
    """Create a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to check that name collisions do not affect any operator."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
