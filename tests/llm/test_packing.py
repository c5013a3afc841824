"""Tests that Harmonic bin packing preserves token IDs exactly and fills sequences efficiently."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlytics.llm import tokens
from matchlytics.llm.packing import assemble_sequences, cut_lengths
from matchlytics.llm.queries import TOKENIZER, packed_pieces
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

EDGE_CASE_STRINGS = [
    *" \n\t\u00a0\u0301\x1c\x00",
    "'s",
    "Σ",
    "İ",
    "e",
    "42",
    "日本",
    "🦁",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


def collect_validated_sequences(pieces):
    """Group pieces by sequence in offset order, checking contiguity, lengths and checksums."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= 2048
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and len(piece.ids) == 4 * piece.length
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoder_matches_reference_tokenizer(folder, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer_json = (folder / name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.BatchEncoder(tokenizer_json)
    common_fragments = [
        *EDGE_CASE_STRINGS,
        "<|endoftext|>",
        "<|EndOfText|>",
        "J",
        "\u030c",
    ]
    common_fragments += "The word , . 'S".split() * 4
    fragments = st.sampled_from(common_fragments) | st.text(max_size=2)

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_cut_lengths_keeps_waste_within_tolerance():
    for total in range(1, 5000):
        lengths = cut_lengths(total, 2048, 32, 0.03)
        waste = sum(
            2048 // (2048 // length) - length for length in lengths if length > 64
        )
        assert sum(lengths) == total and min(lengths) > 0 and waste <= 0.03 * total
    assert cut_lengths(2048 + 700, 2048, 32, 0.03) == [2048, 682, 18]
    assert cut_lengths(700, 2048, 32, 1.0) == [700]


def test_pieces_round_trip_and_fill_sequences_by_size_class(spark, folder):
    rng = random.Random(0)
    texts = [
        generate_text(seed, int(rng.lognormvariate(4, 1.2))) for seed in range(1500)
    ]
    texts += [None, "", " \n", "".join(EDGE_CASE_STRINGS), generate_text(0, 100_000)]
    packed_df = packed_pieces(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    pieces = packed_df.collect()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(folder / TOKENIZER))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)

    sequences = collect_validated_sequences(pieces)
    assert sum(map(len, expected)) > 0.98 * 2048 * len(sequences)
    fixed_count_sequences = [
        seq for seq in sequences.values() if (seq[0].size_class or 32) < 32
    ]
    assert len(fixed_count_sequences) > 0.8 * len(sequences)
    assert all(
        2048 // piece.length == len(seq)
        for seq in fixed_count_sequences
        for piece in seq
    )

    for row in assemble_sequences(packed_df, pad_id=7).collect():
        content = b"".join(piece.ids for piece in sequences[row.sequence_id])
        padding = 0 if row.n_tokens.bit_count() == 1 else 2048 - row.n_tokens
        assert row.ids == content + b"\x07\0\0\0" * padding


def test_packs_duplicate_rows_and_null_ids_individually(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c", None, None)]
    pieces = packed_pieces(documents(spark, rows)).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 3): 2,
        (None, 2): 1,
    }
    assert collect_validated_sequences(pieces)


def test_handles_empty_input(spark):
    assert packed_pieces(documents(spark, [])).collect() == []
