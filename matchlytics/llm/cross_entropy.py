"""Document scoring by cross-entropy difference (Moore & Lewis, 2010).

Two interpolated n-gram models are trained with the same order, smoothing and vocabulary: one on
the target documents, and a background model on all documents. A document that the target model
predicts better than the background model resembles the target.

Both models are distributed and unpruned. Chunks of documents send their distinct n-grams to
hash-partitioned shards, each shard aggregates the counts and returns them in request order, and
each chunk then scores its own tokens. A common n-gram costs one entry per chunk, not one per
occurrence. If that is still too many for a task, relays merge the requests of many chunks into
one, as in a tree aggregation.

The vocabulary is built by running the same exchange on unigrams first, so it grows with the
corpus. Words and n-grams are keyed by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    flat,
    lists,
    segment_sums,
    mix64,
)
from matchlytics.llm.text import iter_text_slices, split_words, sanitized_text
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_MIN_WORD_COUNT = 2
_MODELS = ("target", "background")
_CHUNK_SCHEMA = "doc_ids array<long>, in_target array<boolean>, words binary, tokens binary, n_tokens long"
_REQUEST_SCHEMA = "chunk long, shard long, ngrams array<long>"
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Smoothing and partitioning settings for the n-gram models.

    The vocabulary has no size limit and contains every word that occurs at least twice in the
    target. All other words map to a single unknown token. Unigrams use add-0.5 smoothing.
    A context seen ``c`` times has the interpolation weight ``trust * c / (c + caution)``, and the
    remaining weight goes to the next lower order.

    A task holds either a chunk of ``chunk_bytes`` of text, or a shard of up to roughly
    ``shard_entries`` counts from up to roughly ``fan_in`` chunks or relays. These three settings
    do not affect scores.
    """

    order: int = 2
    trust: float = 0.7
    caution: float = 100.0
    chunk_bytes: int = 4 << 20
    shard_entries: int = 1_000_000
    fan_in: int = 50_000

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("order must be positive")
        if not 0 <= self.trust < 1 or self.caution <= 0:
            raise ValueError("trust must lie in [0, 1), and caution must be positive")
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each document by its cross-entropy difference between the two models.

    Returns ``doc_id``, ``n_tokens``, each model's mean loss in bits, and ``score``. ``score`` is
    ``target_loss - background_loss``, so lower is more similar to the target. ``in_target`` flags
    the target rows, with null treated as false. Scoring is leave-one-out: a document's own counts
    are excluded from both models, so being in the target gives it no advantage.

    Tokens are lowercased words plus one end token, so a null or empty text has one token. Every row
    is a document: duplicates are counted and scored separately, and null ids pass through. Without
    target rows, all words are unknown. Empty input returns no rows. Other columns are ignored. A
    text is never split, so one that exceeds ``chunk_bytes`` needs memory proportional to its size.
    """
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    input_df = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), target_flag
    )

    def compute_scores() -> DataFrame:
        chunks = materialize_and_cleanup(
            docs.sparkSession, lambda: _build_vocabulary_chunks(input_df, settings)
        )
        n_chunks, n_tokens, vocab_size = chunks.agg(
            F.count("*"), F.sum("n_tokens"), F.max("n_known")
        ).first()
        n_entries = settings.order * (n_tokens or 1)
        # The possible outcomes are the vocabulary words plus the unknown and end tokens.
        model = _Model(
            settings,
            math.ceil(n_entries / settings.shard_entries),
            (vocab_size or 0) + 2,
        )

        responses = _lookup_counts(
            model.requests(chunks, _MODELS), n_chunks, settings.fan_in
        )
        cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        losses = cogrouped.applyInArrow(
            lambda chunk, counts: model.losses(chunk, counts), _LOSS_SCHEMA
        )
        return losses.withColumn(
            "score", F.col("target_loss") - F.col("background_loss")
        )

    return materialize_and_cleanup(docs.sparkSession, compute_scores)


def _build_chunks(docs: DataFrame, settings: NgramSettings) -> DataFrame:
    """Tokenize documents, append an end token to each, and materialize one row per chunk."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[text_slice]
                for text_slice in iter_text_slices(batch["text"], settings.chunk_bytes)
            ):
                words = split_words(chunk["text"])
                keys = np.append(words.hashes().clip(_FIRST_WORD), np.uint64(_END))
                codes = np.insert(words.codes, words.bounds[1:], len(keys) - 1)
                yield pa.record_batch(
                    {
                        "doc_ids": lists(chunk["doc_id"], [0, len(chunk)]),
                        "in_target": lists(chunk["in_target"], [0, len(chunk)]),
                        **_pack_tokens(keys, codes),
                    }
                )

    chunks = docs.mapInArrow(encode_chunks, _CHUNK_SCHEMA)
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def _pack_tokens(keys: np.ndarray, codes: np.ndarray) -> dict[str, list]:
    """Dictionary-encode the tokens ``keys[codes]`` as distinct ``words`` and indices into them.

    Words are sorted by descending frequency and the indices are byte-shuffled to compress better.
    """
    words, inverse = np.unique(keys, return_inverse=True)
    by_count = np.argsort(-np.bincount(inverse[codes]), kind="stable")
    indices = np.argsort(by_count).astype("<u4")[inverse][codes]
    tokens = pa.compress(
        indices.view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    return {
        "words": [words[by_count].tobytes()],
        "tokens": [tokens],
        "n_tokens": [len(codes)],
    }


def _unpack_tokens(row: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = pa.decompress(
        row["tokens"][0].as_buffer(), 4 * row["n_tokens"][0].as_py(), "zstd"
    )
    indices = np.frombuffer(byte_planes, "u1").reshape(4, -1).T.ravel().view("<u4")
    return np.frombuffer(row["words"][0].as_buffer(), np.uint64), indices


def _build_vocabulary_chunks(docs: DataFrame, settings: NgramSettings) -> DataFrame:
    """Build chunks with out-of-vocabulary words replaced by the unknown token.

    The ``n_known`` column holds the vocabulary size.
    """
    chunks = _build_chunks(docs, settings)
    n_chunks, n_tokens = chunks.agg(F.count("*"), F.sum("n_tokens")).first()
    n_shards = math.ceil((n_tokens or 1) / settings.shard_entries)
    counter = _Counter(replace(settings, order=1), n_shards)
    vocab_size = (
        chunks.mapInArrow(
            lambda batches: counter.target_words(batches), "word long, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= _MIN_WORD_COUNT)
        .count()
    )
    responses = _lookup_counts(
        counter.requests(chunks, ["target"]), n_chunks, settings.fan_in
    )
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    schema = f"chunk long, {_CHUNK_SCHEMA}"
    vocab_chunks = cogrouped.applyInArrow(
        lambda chunk, counts: counter.known(chunk, counts), schema
    )
    return vocab_chunks.withColumn("n_known", F.lit(vocab_size))


def _lookup_counts(requests: DataFrame, n_requesters: int, fan_in: int) -> DataFrame:
    """Look up the corpus-wide counts for every request.

    Above ``fan_in`` requesters, each relay merges its chunks' requests and acts as a single chunk.
    """
    count_fields = ", ".join(
        f"{name} array<long>" for name in _requested_models(requests.columns)
    )
    response_schema = f"chunk long, shard long, {count_fields}"
    if n_requesters <= fan_in:
        return materialize(
            requests.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, response_schema
            )
        )
    n_relays = math.ceil(n_requesters / fan_in)
    routed = materialize(
        requests.withColumn("relay", F.pmod(F.xxhash64("chunk"), F.lit(n_relays)))
    )
    relays = routed.groupBy("shard", "relay")
    responses = _lookup_counts(
        relays.applyInArrow(_merge_requests, f"{_REQUEST_SCHEMA}, {count_fields}"),
        n_relays,
        fan_in,
    )
    cogrouped = relays.cogroup(responses.groupBy("shard", "chunk"))
    return materialize(cogrouped.applyInArrow(_fan_out_response, response_schema))


def _requested_models(columns: list[str]) -> list[str]:
    """Return the names of the models that have a count column in the request."""
    return [name for name in _MODELS if name in columns]


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's n-gram counts and return the totals in request order."""
    ngram_idx = (
        requests["ngrams"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return _build_responses(requests, ngram_idx, _sum_counts(requests, ngram_idx))


def _merge_requests(requests: pa.Table) -> pa.Table:
    """Merge a relay's requests into one, with its distinct n-grams in ascending order."""
    ngrams, ngram_idx = np.unique(flat(requests["ngrams"]), return_inverse=True)
    columns = {"ngrams": ngrams, **_sum_counts(requests, ngram_idx)}
    return pa.table(
        {"chunk": requests["relay"][:1], "shard": requests["shard"][:1]}
        | {name: lists(values, [0, len(values)]) for name, values in columns.items()}
    )


def _fan_out_response(requests: pa.Table, response: pa.Table) -> pa.Table:
    ngram_idx = np.unique(flat(requests["ngrams"]), return_inverse=True)[1]
    totals = {
        name: flat(response[name]) for name in _requested_models(response.column_names)
    }
    return _build_responses(requests, ngram_idx, totals)


def _sum_counts(requests: pa.Table, ngram_idx: np.ndarray) -> dict[str, np.ndarray]:
    model_names = _requested_models(requests.column_names)
    return {
        name: np.bincount(ngram_idx, flat(requests[name])).astype(np.int64)
        for name in model_names
    }


def _build_responses(
    requests: pa.Table, ngram_idx: np.ndarray, totals: dict[str, np.ndarray]
) -> pa.Table:
    offsets = sizes_to_offsets(pc.list_value_length(requests["ngrams"]).to_numpy())
    counts = {
        name: lists(values[ngram_idx], offsets) for name, values in totals.items()
    }
    pa.default_memory_pool().release_unused()
    return pa.table({"chunk": requests["chunk"], "shard": requests["shard"], **counts})


class _Chunk:
    """The decoded tokens and n-gram index of one chunk.

    ``slots[n]`` maps each token to the index in ``ngrams`` of the n-gram ending at that token.
    The single 0-gram ends at every token, so its count is the number of tokens.
    """

    def __init__(
        self, row: pa.Table | pa.RecordBatch, order: int, n_shards: int
    ) -> None:
        # Workers are reused across tasks, and Arrow would retain the peak memory of earlier steps.
        pa.default_memory_pool().release_unused()
        self.words, self.codes = _unpack_tokens(row)
        tokens = self.words[self.codes]
        self.bounds = np.append(0, np.flatnonzero(tokens == _END) + 1)
        self.owner, self.place = (
            indices.astype(np.int32) for indices in expand_runs(np.diff(self.bounds))
        )
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)[
            self.owner
        ]
        # A document's end token also serves as the context of its first word.
        self.previous = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        self.previous[self.bounds[:-1]] = self.bounds[1:] - 1

        keys = tokens
        self.ngrams = np.append(np.uint64(0), self.words)
        self.slots = [
            np.broadcast_to(np.int32(0), len(tokens)),
            self.codes.astype(np.int32) + 1,
        ]
        for _ in range(1, order):
            keys = mix64(keys[self.previous]) + tokens
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            self.slots.append(inverse.astype(np.int32) + len(self.ngrams))
            self.ngrams = np.append(self.ngrams, distinct_keys)
        shards = mix64(self.ngrams) % np.uint64(n_shards)
        self.shards = shards.astype(np.min_scalar_type(n_shards))
        self.by_shard = np.argsort(self.shards, kind="stable")

    def counts(self, model: str) -> np.ndarray:
        """Count each of ``ngrams`` in this chunk's training documents for ``model``."""
        token_filter = self.in_target if model == "target" else slice(None)
        counts = sum(
            np.bincount(ngram_idx[token_filter], None, len(self.ngrams))
            for ngram_idx in self.slots
        )
        return counts.astype(np.int32)

    def own_counts(self, ngram_idx: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        doc_ngram_keys = self.owner.astype(np.int64) << 32 | ngram_idx
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


@dataclass(frozen=True)
class _Counter:
    settings: NgramSettings
    n_shards: int

    def chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _Chunk]]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            yield row, _Chunk(row, self.settings.order, self.n_shards)

    def requests(self, chunks: DataFrame, models: Sequence[str]) -> DataFrame:
        """Build one request per chunk and shard, with its distinct n-grams and per-model counts."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, chunk in self.chunks(batches):
                shards, sizes = np.unique(chunk.shards, return_counts=True)
                columns, offsets = {
                    "ngrams": chunk.ngrams.view(np.int64)
                }, sizes_to_offsets(sizes)
                columns |= {name: chunk.counts(name) for name in models}
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(row["chunk"][0], len(shards)),
                        "shard": shards.astype("i8"),
                    }
                    | {
                        name: lists(values[chunk.by_shard], offsets)
                        for name, values in columns.items()
                    }
                )

        return chunks.mapInArrow(
            build_requests,
            ", ".join([_REQUEST_SCHEMA, *(f"{m} array<int>" for m in models)]),
        )

    def target_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in self.chunks(batches):
            counts = np.bincount(chunk.codes[chunk.in_target], None, len(chunk.words))
            is_target_word = (counts > 0) & (chunk.words != _END)
            yield pa.record_batch(
                {
                    "word": chunk.words[is_target_word].view(np.int64),
                    "n": counts[is_target_word],
                }
            )

    def known(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _Chunk(row, 1, self.n_shards)
        totals = np.empty(len(chunk.ngrams), np.int64)
        totals[chunk.by_shard] = flat(responses.sort_by("shard")["target"])
        in_vocab = (totals[1:] >= _MIN_WORD_COUNT) | (chunk.words == _END)
        packed = _pack_tokens(
            np.where(in_vocab, chunk.words, np.uint64(_UNKNOWN)), chunk.codes
        )
        return pa.table(
            {name: row[name] for name in ("chunk", "doc_ids", "in_target")} | packed
        )


@dataclass(frozen=True)
class _Model(_Counter):
    n_outcomes: int

    def losses(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _Chunk(row, self.settings.order, self.n_shards)
        responses = responses.sort_by("shard")
        result = {"doc_id": row["doc_ids"][0].values, "n_tokens": np.diff(chunk.bounds)}
        in_doc_counts = [
            result["n_tokens"][chunk.owner],
            *map(chunk.own_counts, chunk.slots[1:]),
        ]
        for name, in_model in (("target", chunk.in_target), ("background", True)):
            totals = np.empty(len(chunk.ngrams), np.int64)
            totals[chunk.by_shard] = flat(responses[name])
            counts = [
                totals[ngram_idx] - in_model * n
                for ngram_idx, n in zip(chunk.slots, in_doc_counts)
            ]
            token_losses = -np.log2(self._chances(chunk, counts))
            result[f"{name}_loss"] = (
                segment_sums(token_losses, chunk.bounds) / result["n_tokens"]
            )
        return pa.table(result)

    def _chances(self, chunk: _Chunk, counts: list[np.ndarray]) -> np.ndarray:
        """Compute each token's probability from the counts of the 0-gram, 1-gram, ... ending at it."""
        probs = (counts[1] + 0.5) / (counts[0] + 0.5 * self.n_outcomes)
        for n in range(2, len(counts)):
            context_counts = counts[n - 1][chunk.previous]
            max_weight = self.settings.trust * (chunk.place >= n - 2)
            weight = max_weight / (context_counts + self.settings.caution)
            probs = weight * counts[n] + (1 - weight * context_counts) * probs
        return probs
