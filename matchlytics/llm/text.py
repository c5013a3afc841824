"""Tokenize batches of texts into words inside a task.

Each batch is dictionary-encoded, so anything that depends only on the word itself is computed once
per distinct word.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets

SLICE_BYTES = 2 << 20

_FOLD_ASCII = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of ``vocabulary[c]`` for ``c`` in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def owners(self) -> np.ndarray:
        """Return the text index for each element of ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    bounds = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_ascii_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split only on non-alphanumeric ASCII characters."""
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(_FOLD_ASCII))
    return split_on_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, folded])
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    lowercased = pc.utf8_lower(texts)
    return split_ascii_words(
        pc.replace_substring_regex(lowercased, _OTHER_SEPARATORS, " ")
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``target_bytes`` each, to bound memory."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    slice_starts = np.unique(byte_offsets // target_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def sanitized_text(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_text_slices(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``sanitized_text()`` as an Arrow UDF, one slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)(sanitized_text())
