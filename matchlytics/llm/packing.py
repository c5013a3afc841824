"""Pack tokenised documents into fixed-length sequences by Harmonic bin packing (Lee & Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of class ``k`` holds exactly ``k`` pieces. The size class depends only on length, so
each task packs its partition in one streaming pass, with one open sequence per class and no
shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlytics.llm.sharing import share
from matchlytics.llm.text import iter_text_slices, sanitized_text
from matchlytics.llm.tokens import ID, BatchEncoder

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
    }
)
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A span of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    n_classes: int = 32,
    slack: float = 0.03,
) -> DataFrame:
    """Pack documents into sequences of up to ``capacity`` tokens, returning one row per piece.

    Each document is tokenised and terminated with ``end_id``. The output columns are ``doc_id``,
    ``start`` and ``length`` within the document, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and the sequence's ``size_class``, which is
    null for the few sequences flushed at the end of a task. ``slack`` trades padding against
    splits; see ``cut_lengths``. The tokenizer file is read on the driver and sent to the executors.

    Null or empty text is encoded as ``end_id`` alone. Rows are not deduplicated, and a null
    ``doc_id`` is preserved. Equal-length pieces are packed in input order, and empty input returns
    no rows. A sequence never spans tasks, so a retried task replaces whole sequences. Other
    columns are ignored. Each text is tokenised in full, so memory use grows with text length.
    """
    if capacity < 1 or n_classes < 1 or slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and slack must not be negative"
        )
    encoder = share(
        docs.sparkSession, BatchEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    end_bytes = np.array([end_id], ID).tobytes()

    def iter_pieces(rows: pa.RecordBatch) -> Iterator[Piece]:
        ids, offsets = encoder().encode(rows["text"])
        for doc_id, begin, end in zip(rows["doc_id"].to_pylist(), offsets, offsets[1:]):
            encoded = ids[begin:end].tobytes() + end_bytes
            n_tokens = int(end - begin) + 1
            start = 0
            for length in cut_lengths(n_tokens, capacity, n_classes, slack):
                piece_bytes = encoded[
                    start * ID.itemsize : (start + length) * ID.itemsize
                ]
                yield Piece(doc_id, start, length, piece_bytes, n_tokens)
                start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            packer = packer or _Packer(capacity, n_classes, batch["part"][0].as_py())
            for row_slice in iter_text_slices(batch["text"]):
                yield from _as_batches(packer.add(iter_pieces(batch[row_slice])))
        if packer:
            yield from _as_batches(packer.finish())

    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("part"),
    )
    return rows.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def cut_lengths(
    n_tokens: int, capacity: int, n_classes: int, slack: float
) -> list[int]:
    """Return the piece lengths for splitting a document of ``n_tokens`` tokens.

    Full-length sequences are split off first. The remainder stays in one piece if it falls in the
    last size class or leaves at most ``slack * n_tokens`` tokens of its slot unused. Otherwise, a
    piece that exactly fills a slot of the next class is split off and the check repeats.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        no_split = (
            size_class >= n_classes
            or capacity // size_class - remainder <= slack * n_tokens
        )
        lengths.append(remainder if no_split else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's ``ids``, padded for training, with ``n_tokens`` and ``piece_lengths``.

    Sequences whose length is a power of two already batch efficiently and are not padded.
    """
    n_tokens = F.col("n_tokens")
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padding = F.repeat(
        F.lit(np.array([pad_id], ID).tobytes().hex()), pad_length.cast("int")
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.concat(
                F.aggregate(
                    "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ),
                F.unhex(padding),
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


class _Packer:
    """Buffer one task's open sequences and yield their rows as each sequence is closed."""

    def __init__(self, capacity: int, n_classes: int, partition_id: int) -> None:
        self._capacity = capacity
        self._classes = n_classes
        self._next_id = partition_id << _SEQUENCE_BITS
        self._open: defaultdict[int, list[Piece]] = defaultdict(list)
        self._small_tokens = 0

    def add(self, pieces: Iterable[Piece]) -> Iterator[tuple]:
        """Add pieces, closing a class ``k`` sequence once it holds ``k`` of them.

        The last class takes all smaller pieces and closes when the next would exceed capacity.
        """
        for piece in pieces:
            size_class = min(self._capacity // piece.length, self._classes)
            if size_class == self._classes:
                if self._small_tokens + piece.length > self._capacity:
                    yield from self._close(self._open.pop(size_class), size_class)
                    self._small_tokens = 0
                self._small_tokens += piece.length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class < self._classes:
                yield from self._close(self._open.pop(size_class), size_class)

    def finish(self) -> Iterator[tuple]:
        """Repack and flush open sequences by first-fit decreasing, as they average half full."""
        remaining = [piece for pieces in self._open.values() for piece in pieces]
        remaining.sort(key=lambda piece: -piece.length)
        while remaining:
            packed = []
            deferred = []
            free_capacity = self._capacity
            for piece in remaining:
                if piece.length <= free_capacity:
                    packed.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield from self._close(packed, None)
            remaining = deferred

    def _close(self, pieces: list[Piece], size_class: int | None) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self._next_id, offset, size_class
            offset += piece.length
        self._next_id += 1


def _as_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    if columns := list(zip(*rows)):
        yield pa.record_batch(columns, _PIECE_SCHEMA)
