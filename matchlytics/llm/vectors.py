"""Validate embeddings and convert them to NumPy matrices within a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each row's ``vec_id`` and its embedding as a double-precision ``vector``.

    ``vector`` is null if the embedding is null, all zeros, or has a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    return embeddings.select(F.col("vec_id").cast("long"), valid_vector.alias("vector"))


def split_by_dimension(vectors: DataFrame) -> dict[int, DataFrame]:
    """Split a materialised DataFrame by ``vector`` dimension. Each is a separate vector space."""
    dimension_col = F.size("vector")
    dimensions = sorted(
        row[0] for row in vectors.select(dimension_col).distinct().collect()
    )
    if len(dimensions) == 1:
        return {dimensions[0]: vectors}
    return {
        dimension: vectors.filter(dimension_col == dimension)
        for dimension in dimensions
    }


def draw(df: DataFrame, key: Column, n_rows: int, n_samples: int) -> pa.Table:
    """Collect up to ``n_samples`` of the ``n_rows`` rows, choosing the smallest ``key`` hashes."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    candidates = df.filter(
        key_hash < (n_samples + 5 * math.sqrt(n_samples) + 10) / max(n_rows, 1)
    )
    return candidates.orderBy(key_hash).limit(n_samples).toArrow()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to prevent overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def inner_products(
    a: np.ndarray, a_indices: np.ndarray, b: np.ndarray, b_indices: np.ndarray
) -> np.ndarray:
    """Compute ``a[a_indices] . b[b_indices]``, summing in a fixed order for reproducibility."""
    total = np.zeros(len(a_indices))
    for a_col, b_col in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        total += a_col[a_indices] * b_col[b_indices]
    return total
