"""Tests for corpus queries against reference SQL, on samples with synthetic near-duplicates."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from matchlytics.llm import queries, queries_sql
from tests.compare import assert_same_rows


def assert_matches(result_df, sql, data_dir, table_name):
    with duckdb.connect() as db:
        db.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected = db.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(result_df, expected)


def test_near_duplicate_classes(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = queries.near_duplicate_classes(spark, data_dir)
    assert_matches(result_df, queries_sql.NEAR_DUPLICATE_CLASSES, data_dir, "documents")


def test_embedding_duplicates(spark, data_root, tmp_path):
    embeddings = pq.read_table(f"{data_root}/sf0.01/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    noisy_copies = np.repeat(embeddings[:10], 8, axis=0) + np.random.default_rng(
        0
    ).normal(0, 0.05, (80, 64))
    vectors = pa.array(
        [*embeddings, *noisy_copies.tolist(), None, [0.0] * 64], pa.list_(pa.float32())
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches(result_df, queries_sql.EMBEDDING_DUPLICATES, tmp_path, "embeddings")
