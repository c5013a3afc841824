"""Read and write token store files from a single task or data loader.

==================  ================================================================================
``store.json``      Metadata: the bytes per token id and the number of index partitions. It is
                    written last.
``ids/<n>.bin``     A shard of raw little-endian unsigned token ids. In file name order, the shards
                    hold all documents sorted by ascending document id.
``index/<n>.mph``   An index partition: an 8-byte key count, the displacements of a minimal perfect
                    hash, and one ``SLOT`` per key.
``catalog/``        A Parquet table of all documents and their locations.
==================  ================================================================================

A key's fingerprint is the XXH64 of its eight bytes with seed 42, matching Spark's ``xxhash64``.
This mapping is one-to-one, so lookups have no false positives. A key's partition is its
fingerprint, as a signed integer, modulo the number of partitions.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from matchlytics.llm.perfect_hash import (
    DISPLACEMENT,
    find_displacements,
    group_count,
    groups_of,
    slots_of,
)

# ``offset`` is a document's token offset within its shard; ``start`` is its offset in the store.
SLOT = np.dtype(
    {
        "names": ["fingerprint", "shard", "offset", "n_tokens", "start"],
        "formats": ["<u8", "<i8", "<u4", "<u4", "<i8"],
    }
)

_DESCRIPTION = "store.json"
_KEY_COUNT = np.dtype("<i8")
_FINGERPRINT_SEED = 42


@dataclass(frozen=True)
class TokenFiles:
    """A token store at ``root``, an absolute path or a URI that both Spark and PyArrow can open."""

    root: str
    id_bytes: int
    n_parts: int = 0

    @classmethod
    def open(cls, root: str) -> "TokenFiles":
        """Open a completed store. Raise ``FileNotFoundError`` if it is only partially written."""
        with _open_input(root, _DESCRIPTION) as file:
            return cls(root, **json.loads(file.read()))

    @property
    def id_type(self) -> np.dtype:
        """The dtype of the token ids in the shards."""
        return np.dtype(f"<u{self.id_bytes}")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four reads at any store size."""
        digest = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _FINGERPRINT_SEED
        )
        key = np.array([digest], np.uint64)
        with _open_input(
            self.root, _partition_name(int(key.view(np.int64)[0]) % self.n_parts)
        ) as part:
            if not (n_keys := int(_read(part, 0, _KEY_COUNT)[0])):
                return None
            group = groups_of(key, n_keys)[0]
            displacement = _read(
                part, _KEY_COUNT.itemsize + group * DISPLACEMENT.itemsize, DISPLACEMENT
            )
            slot_index = slots_of(key, displacement, n_keys)[0]
            [slot] = _read(
                part, _slots_offset(n_keys) + slot_index * SLOT.itemsize, SLOT
            )
        if slot["fingerprint"] != digest:
            return None
        with self.open_shard(slot["shard"]) as shard:
            return self.read_ids(shard, slot["offset"], slot["n_tokens"])

    def open_shard(self, shard: int) -> pa.NativeFile:
        """Open a shard for use with ``read_ids``."""
        return _open_input(self.root, _shard_name(shard))

    def read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from an open shard, starting at token ``offset``."""
        return _read(shard, int(offset) * self.id_bytes, self.id_type, int(count))

    def read_part(self, part: int) -> "IndexPart":
        """Load a whole index partition for batch lookups."""
        with _open_input(self.root, _partition_name(part)) as file:
            n_keys = int(_read(file, 0, _KEY_COUNT)[0])
            n_groups = group_count(n_keys)
            displacements = _read(file, _KEY_COUNT.itemsize, DISPLACEMENT, n_groups)
            return IndexPart(
                displacements, _read(file, _slots_offset(n_keys), SLOT, n_keys)
            )

    def new_shard(self, shard: int):
        """Return a context manager that writes a shard atomically."""
        return _atomic_write(self.root, _shard_name(shard))

    def write_part(self, part: int, index: "IndexPart") -> None:
        """Write an index partition."""
        with _atomic_write(self.root, _partition_name(part)) as file:
            for array in (
                np.array(len(index.slots), _KEY_COUNT),
                index.displacements,
                index.slots,
            ):
                file.write(array.tobytes())

    def finish(self) -> None:
        """Commit the store by writing its metadata file."""
        with _atomic_write(self.root, _DESCRIPTION) as file:
            file.write(
                json.dumps(
                    {"id_bytes": self.id_bytes, "n_parts": self.n_parts}
                ).encode()
            )


@dataclass(frozen=True)
class IndexPart:
    """An index partition whose ``slots`` are addressed by a perfect hash of the key fingerprint."""

    displacements: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> "IndexPart":
        """Build a partition from entries with distinct fingerprints, given in any order."""
        part = cls(find_displacements(entries["fingerprint"]), np.empty_like(entries))
        part.slots[part._numbers(entries["fingerprint"])] = entries
        return part

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints and return a mask of those found, along with their slots."""
        if not len(self.slots):
            return np.zeros(len(fingerprints), bool), self.slots
        slots = self.slots[self._numbers(fingerprints)]
        found = slots["fingerprint"] == fingerprints
        return found, slots[found]

    def _numbers(self, fingerprints: np.ndarray) -> np.ndarray:
        groups = groups_of(fingerprints, len(self.slots))
        return slots_of(fingerprints, self.displacements[groups], len(self.slots))


def _shard_name(shard: int) -> str:
    return f"ids/{shard:012x}.bin"


def _partition_name(part: int) -> str:
    return f"index/{part:08d}.mph"


def _slots_offset(n_keys: int) -> int:
    return _KEY_COUNT.itemsize + group_count(n_keys) * DISPLACEMENT.itemsize


def _read(
    file: pa.NativeFile, byte_offset: int, kind: np.dtype, count: int = 1
) -> np.ndarray:
    """Read ``count`` values of dtype ``kind`` at ``byte_offset``. Fail if the file is truncated."""
    return np.frombuffer(file.read_at(count * kind.itemsize, byte_offset), kind, count)


def _open_input(root: str, name: str) -> pa.NativeFile:
    fs, base_path = FileSystem.from_uri(root)
    return fs.open_input_file(f"{base_path}/{name}")


@contextmanager
def _atomic_write(root: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task attempts cannot mix output."""
    fs, base_path = FileSystem.from_uri(root)
    target_path = f"{base_path}/{name}"
    temp_path = f"{base_path}/_attempt-{uuid.uuid4().hex}"
    fs.create_dir(target_path.rpartition("/")[0])
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, target_path)
