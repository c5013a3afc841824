"""Tests for token store round trips and the store's perfect hash index."""

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlytics.llm import perfect_hash, token_files
from matchlytics.llm.id_ranges import range_partition_by_id
from matchlytics.llm.queries import stored_token_checksums, tokenizer_file
from matchlytics.llm.token_files import TokenFiles
from matchlytics.llm.token_store import (
    fetch_documents,
    read_token_store,
    write_token_store,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def brute_force_token_store(rows, end_id):
    """Yield ``(doc_id, start, n_tokens, ids)`` for each row, in storage order."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("n_keys", [*range(1, 12), 100, 200_000])
def test_hash_is_minimal_perfect_and_order_independent(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * np.uint64(2**40)
    displacements = perfect_hash.find_displacements(keys)
    key_displacements = displacements[perfect_hash.groups_of(keys, n_keys)]
    assert np.array_equal(
        np.sort(perfect_hash.slots_of(keys, key_displacements, n_keys)),
        np.arange(n_keys),
    )
    assert np.array_equal(perfect_hash.find_displacements(keys[::-1]), displacements)
    with pytest.raises(ValueError):
        perfect_hash.find_displacements(np.append(keys, keys[:1]))


def test_sample_document_checksums_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = brute_force_token_store(zip(*table.values()), 2)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert_same_rows(stored_token_checksums(spark, data_dir), expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, monkeypatch, end_id, id_type
):
    rows = [(i * 7919 % 1000 - 300, generate_text(i, i % 20)) for i in range(500)]
    rows += [
        (2000, None),
        (2001, ""),
        (2**63 - 1, "Größe 日本語 <|endoftext|>"),
        (-(2**63), "low"),
    ]
    rows += [
        (2002, "b"),
        (2002, "a"),
        (2002, "a"),
        (None, "y"),
        (None, "x"),
        *[(2004, "z")] * 120,
    ]
    rows += [(2003, generate_text(1, 60_000))]
    store_dir = tmp_path / "my tokens"
    docs = with_conflicting_columns(documents(spark, rows))
    size_options = {"shard_tokens": 1500, "part_keys": 60}
    write_token_store(
        docs, str(store_dir), tokenizer_file(), end_id=end_id, **size_options
    )
    expected = list(brute_force_token_store(rows, end_id))
    assert_same_rows(read_token_store(spark, str(store_dir)), expected)

    shards = sorted((store_dir / "ids").iterdir())
    payload = np.concatenate(
        [np.fromfile(shard, id_type) for shard in shards], dtype="<u4"
    )
    assert payload.tobytes() == b"".join(row[-1] for row in expected)
    assert len(shards) > 10 and len(list((store_dir / "index").iterdir())) > 5

    first_row_by_id = {row[0]: row for row in reversed(expected) if row[0] is not None}
    keys_df = spark.createDataFrame(
        [[2002], [2002], [None], [-300], [5555]], "doc_id int"
    )
    assert_same_rows(
        fetch_documents(str(store_dir), keys_df),
        [first_row_by_id[2002], first_row_by_id[-300]],
    )

    store = TokenFiles.open(str(store_dir))
    read_counter = itertools.count()
    original_read = token_files._read
    monkeypatch.setattr(
        token_files,
        "_read",
        lambda *args: (next(read_counter), original_read(*args))[1],
    )
    assert all(
        store.get(key).astype("<u4").tobytes() == row[-1]
        for key, row in first_row_by_id.items()
    )
    assert next(read_counter) == 4 * len(first_row_by_id)
    assert all(store.get(missing_id) is None for missing_id in range(3000, 4000))


def test_each_text_is_read_once(spark, tmp_path):
    read_counter = spark.sparkContext.accumulator(0)

    def read_text(doc_id):
        read_counter.add(1)
        return f"document {doc_id}"

    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.udf(read_text)("id").alias("text")
    )
    write_token_store(docs, str(tmp_path / "tokens"), tokenizer_file(), end_id=2)
    assert read_counter.value == 300


def test_range_partitions_balance_skewed_ids_regardless_of_input_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id * id * id * id - 1000 AS doc_id", "'' AS text"
    )
    rows, repartitioned_rows = (
        range_partition_by_id(df).collect() for df in (docs, docs.repartition(7))
    )
    assert rows == repartitioned_rows == sorted(rows)
    assert np.bincount([row.part for row in rows]) == pytest.approx(
        [5000] * 4, rel=0.15
    )


def test_sorts_ids_beyond_double_precision(spark):
    ids = [*range(2**63 - 5000, 2**63, 7), None]
    docs = documents(spark, [(doc_id, "") for doc_id in reversed(ids)])
    assert [row.doc_id for row in range_partition_by_id(docs).collect()] == ids


def test_empty_incomplete_and_corrupt_stores(spark, tmp_path):
    empty_dir = str(tmp_path / "empty")
    single_doc_dir = str(tmp_path / "single")
    assert (
        write_token_store(
            documents(spark, []), empty_dir, tokenizer_file(), end_id=2
        ).get(1)
        is None
    )
    assert read_token_store(spark, empty_dir).collect() == []
    assert fetch_documents(empty_dir, spark.range(3).toDF("doc_id")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), empty_dir, tokenizer_file(), end_id=2)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))

    store = write_token_store(
        documents(spark, [(1, "a b c")]), single_doc_dir, tokenizer_file(), end_id=2
    )
    [shard] = (tmp_path / "single" / "ids").iterdir()
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(ValueError):
        store.get(1)
