"""Store a tokenised corpus as raw token ids, with constant-time lookup by document id.

Range partition boundaries are computed from the document ids alone, so the texts are read once.
Each task sorts its partition and tokenises it into shards. Only the document locations are then
hash-partitioned into index partitions of bounded size, each with its own minimal perfect hash. See
``token_files`` for the file format. Writes are idempotent: a retried task writes the same bytes to
the same paths.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlytics.llm.arrays import sizes_to_offsets
from matchlytics.llm.id_ranges import range_partition_by_id
from matchlytics.llm.sharing import share
from matchlytics.llm.text import iter_text_slices, sanitized_text
from matchlytics.llm.token_files import SLOT, IndexPart, TokenFiles
from matchlytics.llm.tokens import ID, BatchEncoder
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.windows import with_running_sums
from matchlytics.sources import folders
from matchlytics.sources.scratch import materialize, scratch_scope

_LOCATION_COLUMNS = ["shard", "offset", "n_tokens", "start"]
_WRITTEN_SCHEMA = "doc_id long, keyed boolean, shard long, offset long, n_tokens long"
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SHARD_BITS = 20
# Shards are read in stripes of this many tokens, which bounds the batch size.
_STRIPE_TOKENS = 1 << 20


class _EncodedBatch(NamedTuple):
    """Catalog columns and concatenated token ids for consecutive documents in one shard."""

    shard: int
    rows: pa.RecordBatch
    ids: np.ndarray


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 28,
    part_keys: int = 1_000_000,
) -> TokenFiles:
    """Write each document's token ids and ``end_id`` to a new ``path``, sorted by ``doc_id``.

    Token ids use two bytes if the vocabulary fits, and four otherwise. Shards are limited to about
    ``shard_tokens`` tokens, but a document is never split across shards. Each index partition has
    about ``part_keys`` keys and must fit in a task's memory.

    A null or empty text is stored as just ``end_id``. Every row is stored: rows with a duplicate
    ``doc_id`` are ordered by text, and null ids sort last. The index points to the first row for
    each id, and null ids are not indexed. Empty input produces an empty store. Other columns are
    ignored.
    """
    if not 0 < shard_tokens < 2**32 or not 0 <= end_id < 2**32 or part_keys < 1:
        raise ValueError(
            "shard_tokens and end_id must fit 32 bits, and part_keys must be positive"
        )
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} is in use")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    files = TokenFiles(folders.as_uri(spark, path), 2 if max_token_id < 2**16 else 4)

    with scratch_scope(spark):
        written = materialize(
            _write_shards(docs, files, tokenizer_json, end_id, shard_tokens)
        )
        shards = materialize(
            written.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        single_group = shards.withColumn("store", F.lit(0))
        ends = with_running_sums(
            single_group, ["store"], ["shard"], {"end": F.col("size")}, shards.count()
        )
        catalog = written.join(ends, "shard").withColumn(
            "start", F.expr("end - size + offset")
        )
        catalog.select("doc_id", "keyed", *_LOCATION_COLUMNS).write.parquet(
            f"{path}/catalog"
        )

        files = replace(files, n_parts=max(1, math.ceil(written.count() / part_keys)))
        _write_index(_read_catalog(spark, path).filter("keyed"), files)
    files.finish()
    return files


def fetch_documents(path: str, keys: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct key in the store.

    ``start`` is the document's global token offset. ``ids`` holds little-endian uint32 token ids,
    regardless of their width on disk. Only the index partitions and shard ranges needed for
    ``keys`` are read. Null and unmatched keys are dropped.
    """
    files = TokenFiles.open(folders.as_uri(keys.sparkSession, path))
    return _read_payloads(_lookup_locations(keys, files), files)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows with the ``fetch_documents`` schema, locating keyed rows via the index."""
    files = TokenFiles.open(folders.as_uri(spark, path))
    catalog = _read_catalog(spark, path)
    unindexed = catalog.filter("NOT keyed").select("doc_id", *_LOCATION_COLUMNS)
    return _read_payloads(
        _lookup_locations(catalog.filter("keyed"), files).union(unindexed), files
    )


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{folders.escape_glob(path)}/catalog")


def _write_shards(
    docs: DataFrame,
    files: TokenFiles,
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Return each document's shard location. Evaluating the result writes the shards."""
    get_encoder = share(docs.sparkSession, BatchEncoder(tokenizer_json))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        token_offset, last_id = 0, None
        for rows in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            ids, bounds = get_encoder().encode(rows["text"])
            ids = np.insert(ids.astype(files.id_type), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            doc_ids = rows["doc_id"].to_pylist()
            keyed = [
                curr not in (None, prev)
                for curr, prev in zip(doc_ids, [last_id, *doc_ids])
            ]
            metadata = pa.record_batch(
                {"doc_id": rows["doc_id"], "keyed": keyed, "n_tokens": np.diff(bounds)}
            )
            first_shard = rows["part"][0].as_py() << _SHARD_BITS
            for shard, run in _iter_value_runs(
                first_shard + (token_offset + bounds[:-1]) // shard_tokens
            ):
                yield _EncodedBatch(
                    shard, metadata[run], ids[bounds[run.start] : bounds[run.stop]]
                )
            token_offset, last_id = token_offset + len(ids), doc_ids[-1]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            encode_batches(batches), lambda batch: batch.shard
        ):
            with files.new_shard(shard) as file:
                for _, rows, ids in shard_batches:
                    offsets = (
                        file.tell() // files.id_bytes
                        + sizes_to_offsets(rows["n_tokens"])[:-1]
                    )
                    file.write(ids.tobytes())
                    rows = rows.add_column(2, "offset", pa.array(offsets))
                    yield rows.add_column(2, "shard", pa.repeat(shard, len(rows)))

    rows = range_partition_by_id(docs).select(
        "doc_id", sanitized_text().alias("text"), "part"
    )
    return rows.mapInArrow(write_partition, _WRITTEN_SCHEMA)


def _with_partition(df: DataFrame, files: TokenFiles) -> DataFrame:
    fingerprint = F.xxhash64("doc_id")
    part_id = F.pmod(fingerprint, F.lit(files.n_parts))
    return df.withColumns({"fingerprint": fingerprint, "part": part_id})


def _write_index(keyed_rows: DataFrame, files: TokenFiles) -> None:
    """Write every index partition, including empty ones."""

    def write_partition(part: pa.Table, rows: pa.Table) -> pa.Table:
        entries = np.empty(len(rows), SLOT)
        for name in SLOT.names:
            entries[name] = rows[name].to_numpy()
        files.write_part(part["part"][0].as_py(), IndexPart.of(entries))
        return part

    inputs = keyed_rows.sparkSession.range(files.n_parts).toDF("part"), _with_partition(
        keyed_rows, files
    )
    parts, entries = (
        repartition_by_keys(df, ["part"]).groupBy("part") for df in inputs
    )
    parts.cogroup(entries).applyInArrow(write_partition, "part long").count()


def _lookup_locations(keys: DataFrame, files: TokenFiles) -> DataFrame:
    """Look up each key's document location in the index."""

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_part_id, index = None, None
        for batch in batches:
            for part_id, run in _iter_value_runs(batch["part"].to_numpy()):
                if part_id != loaded_part_id:
                    loaded_part_id = part_id
                    index = files.read_part(part_id)
                found, slots = index.find(
                    batch["fingerprint"][run].to_numpy().view(np.uint64)
                )
                locations = {
                    name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][run].filter(found), **locations}
                )

    distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
    partitioned = repartition_by_keys(
        _with_partition(distinct_keys, files), ["part"]
    ).sortWithinPartitions("part")
    return partitioned.mapInArrow(lookup_batches, _LOCATION_SCHEMA)


def _read_payloads(locations: DataFrame, files: TokenFiles) -> DataFrame:
    """Read the token ids at the given locations, coalescing reads of adjacent documents."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, run in _iter_value_runs(batch["shard"].to_numpy()):
                with files.open_shard(shard) as file:
                    for _, stripe in _iter_value_runs(batch[run]["stripe"].to_numpy()):
                        yield _with_ids(batch[run][stripe], files, file)

    striped = locations.withColumn("stripe", F.expr(f"offset div {_STRIPE_TOKENS}"))
    partitioned = repartition_by_keys(
        striped, ["shard", "stripe"]
    ).sortWithinPartitions("shard", "offset")
    return partitioned.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _with_ids(
    rows: pa.RecordBatch, files: TokenFiles, shard: pa.NativeFile
) -> pa.RecordBatch:
    offsets = rows["offset"].to_numpy()
    bounds = sizes_to_offsets(rows["n_tokens"])
    chunks = [
        files.read_ids(shard, offsets[run.start], bounds[run.stop] - bounds[run.start])
        for _, run in _iter_value_runs(offsets - bounds[:-1])
    ]
    buffers = map(
        pa.py_buffer, (bounds * ID.itemsize, np.concatenate(chunks, dtype=ID))
    )
    ids = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, *buffers]).cast(
        pa.binary()
    )
    return rows.select(["doc_id", "start", "n_tokens"]).append_column("ids", ids)


def _iter_value_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(value, slice)`` pair for each run of equal values in an ascending array."""
    distinct, starts = (
        array.tolist() for array in np.unique(values, return_index=True)
    )
    return zip(distinct, map(slice, starts, [*starts[1:], len(values)]))
