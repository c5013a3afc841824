"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from matchlytics.llm.arrays import sizes_to_offsets, concat_ranges
from matchlytics.llm.text import split_on_whitespace

ID = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# The normalizer sequence and pre-tokenizer split pattern used by CLIP-style tokenizers.
_LOWER_CASING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class BatchEncoder:
    """Encode full texts as token ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are split on whitespace and each distinct word is
    encoded once and cached. Otherwise, texts are passed to the tokenizer unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self._drops_blanks:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID) for encoding in encodings]
            return np.concatenate(ids), sizes_to_offsets(
                [len(sequence) for sequence in ids]
            )

        words = split_on_whitespace(self._with_fewer_spellings(texts))
        packed = self._look_up(words.spellings())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID.itemsize
        gather_indices = concat_ranges(
            sizes_to_offsets(sizes)[words.codes], sizes[words.codes]
        )
        ids = np.frombuffer(b"".join(packed), ID)[gather_indices]
        return ids, sizes_to_offsets(sizes[words.codes])[words.bounds]

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_blanks(self) -> bool:
        probes = ["a", "b", " a\t\n\v\f\r b a "]
        encodings = self._load().encode_batch(probes, add_special_tokens=False)
        a_ids, b_ids, combined_ids = (encoding.ids for encoding in encodings)
        return combined_ids == a_ids + b_ids + a_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        if self._drops_blanks:
            # Words never contain a newline, so it is a safe delimiter token for batching them.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            # Only cache misses reach the model, so its internal cache would just add overhead.
            if hasattr(tokenizer.model, "_resize_cache"):
                tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _ignores_case_and_stops(self) -> bool:
        config = json.loads(self._definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        [split, *_] = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        return normalizers == _LOWER_CASING and split.get("pattern") == {
            "Regex": _LETTERS_APART
        }

    def _with_fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Normalise "Word," to "word ," where the token ids are guaranteed not to change.

        This halves the number of distinct words. Only ASCII characters followed by ASCII are
        changed, since no combining mark can attach to them. The batch is returned unchanged if it
        might contain a special token.
        """
        if not self._ignores_case_and_stops:
            return texts
        _, offsets, content = (
            pa.concat_arrays([texts]).cast(pa.large_string()).buffers()
        )
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(content, np.uint8, offsets[-1]).copy()
        lowered = data.tobytes().lower()
        special = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            token != "\n" and token.encode().lower() in lowered for token in special
        ):
            return texts

        np.copyto(
            data[:-1], np.frombuffer(lowered, np.uint8)[:-1], where=data[1:] < 128
        )
        punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        punct_idx = punct_idx[
            (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
        ]
        buffers = offsets + np.searchsorted(punct_idx, offsets), np.insert(
            data, punct_idx, ord(" ")
        )
        return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))

    def _look_up(self, words: list[str]) -> list[bytes]:
        if (
            len(self._known) > _REMEMBERED_WORDS
            or self._known_bytes > _REMEMBERED_BYTES
        ):
            # Evict the newer half of the cache: words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = sum(map(len, self._known.values()))
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._encode([words[i] for i in indices]), strict=True
            ):
                packed[index] = self._known[words[index]] = ids
        return packed

    def _encode(self, words: list[str]) -> list[bytes]:
        joined = "\n".join(words) + "\n"
        [encoding] = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n")) * ID.itemsize
        packed = ids.tobytes()
        starts = [0, *(ends + ID.itemsize).tolist()]
        self._known_bytes += len(packed)
        return [packed[start:end] for start, end in zip(starts, ends.tolist())]
