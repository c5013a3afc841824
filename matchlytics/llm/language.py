"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions
and are stored slot by slot, one bit per language, so the AND of an n-gram's slots is the bitmask
of every language that contains it. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, segment_sums, mix64
from matchlytics.llm.sharing import share
from matchlytics.llm.text import (
    map_text_slices,
    iter_text_slices,
    split_words,
    sanitized_text,
)
from matchlytics.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_ORDERS = (1, 3, 5)
_PROBES = 3
# With three probes, this many slots per n-gram give a false positive rate of about 0.5%.
_SLOTS_PER_NGRAM = 16
# All probes of an n-gram fall in one stripe of its filter, so stripes are built independently.
_STRIPE_SLOTS = 1 << 20
_MAX_FILTER_BYTES = 256 << 20
_BUFFERED_NGRAMS = 2_000_000
_VERDICT = "struct<lang_pred: string, score: double, margin: double>"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``slots[s, i // 8]`` is slot ``s`` of the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each hashed n-gram, a bitmask of the languages whose filters contain it."""
        probe_masks = [
            self.slots[slot_idx] for slot_idx in _hash_slots(ngrams, len(self.slots))
        ]
        return np.bitwise_and.reduce(probe_masks)

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit rate per language, and its total n-gram count.

        Hit rates are corrected for false positives.
        """
        words = split_words(texts)
        word_hits = np.zeros((len(self.languages), len(words.vocabulary)), np.int32)
        ngrams_per_word = np.zeros(len(words.vocabulary), np.int64)
        for ngrams, sizes in _ngrams(words.vocabulary):
            masks = self.containing(ngrams)
            offsets = sizes_to_offsets(sizes)
            ngrams_per_word += sizes
            for lang_idx, lang_hits in enumerate(word_hits):
                bits = masks[:, lang_idx // 8] >> (lang_idx % 8) & 1
                lang_hits += segment_sums(bits.astype(np.int32), offsets)

        totals = segment_sums(ngrams_per_word[words.codes], words.bounds)
        hits = np.zeros((len(texts), len(self.languages)))
        for lang_idx, lang_hits in enumerate(word_hits):
            hits[:, lang_idx] = segment_sums(lang_hits[words.codes], words.bounds)
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        ), totals

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text. See ``identify_languages`` for the output fields."""
        scores, totals = self.coverage(texts)
        # Pad with two -inf scores so the top two exist even with fewer than two languages.
        scores = np.pad(scores, [(0, 0), (0, 2)], constant_values=-np.inf)
        best_idx = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].clip(0, 1).T
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        columns = [labels, pa.array(best_score), pa.array(best_score - second_score)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "margin"])


def fit_language_filters(
    labelled_df: DataFrame,
    *,
    max_rows: int = 200_000,
    min_count: int = 1,
    typical: float = 0.25,
    n_slots: int | None = None,
) -> LanguageFilters:
    """Fit one Bloom filter per ``lang`` on the labelled rows whose ``text`` contains a letter.

    A language with more than ``max_rows`` rows is deterministically downsampled to about that many.
    An n-gram is added to a language's filter if it occurs there at least ``min_count`` times,
    regardless of corpus size, and its relative frequency is at least ``typical`` times its maximum
    in any language. This excludes n-grams from quotations and mislabelled rows. Rows are not
    deduplicated.

    Unless ``n_slots`` is given, the filters are sized for the language with the most n-grams, up to
    256 MB in total. Overloaded filters have no false negatives, only more false positives, which
    scoring corrects for.
    """
    with scratch_scope(labelled_df.sparkSession):
        training_df = _sample_training_rows(labelled_df, max_rows)
        partial_counts = training_df.mapInArrow(
            _count_ngrams, "lang string, ngram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        )
        totals = dict(counts.groupBy("lang").sum("n").collect())
        filter_ngrams = materialize(
            _select_filter_ngrams(counts, totals, min_count, typical)
        )

        languages = tuple(sorted(totals))
        mask_bytes = (len(totals) + 7) // 8
        if not n_slots:
            max_ngrams = max(
                dict(filter_ngrams.groupBy("lang").count().collect()).values(),
                default=0,
            )
            max_slots = _MAX_FILTER_BYTES // max(mask_bytes, 1)
            n_slots = max(_STRIPE_SLOTS, min(_SLOTS_PER_NGRAM * max_ngrams, max_slots))
        n_stripes, stripe_size = _stripe_layout(n_slots)
        slots = np.zeros((n_stripes, stripe_size, mask_bytes), np.uint8)
        n_set_bits = np.zeros(len(languages))
        for language, stripe, packed in _build_stripes(
            filter_ngrams, n_slots
        ).collect():
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=stripe_size)
            lang_idx = languages.index(language)
            slots[stripe, :, lang_idx // 8] |= bits << (lang_idx % 8)
            n_set_bits[lang_idx] += np.count_nonzero(bits)
    fp_rates = (n_set_bits / (n_stripes * stripe_size + 1)) ** _PROBES
    return LanguageFilters(
        languages, slots.reshape(n_stripes * stripe_size, mask_bytes), fp_rates
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``margin``. ``score`` is the fraction of the
    text's n-grams found in the predicted language, and ``margin`` is its lead over the second-best
    language. Ties go to the language that sorts first. The result is ``und`` with score 0 if the
    text is null or has no letters, or if no language was fitted.

    Rows are scored independently without a shuffle, so duplicate rows and null ids pass through,
    and empty input returns no rows. Other columns are ignored. A text is never split, so a very
    long one needs memory proportional to its size.
    """
    predictions = docs.select(
        "doc_id", _verdict(docs.sparkSession, filters).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``.

    Sets ``lang`` to the predicted language and preserves all other columns.
    """
    prediction = _verdict(docs.sparkSession, filters)
    is_confident = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    # Exploding a single-element or null array filters the rows without evaluating the UDF twice.
    accepted_lang = F.when(is_confident, F.array(prediction["lang_pred"]))
    return docs.withColumn("lang", F.explode(accepted_lang))


def _verdict(spark: SparkSession, filters: LanguageFilters) -> Column:
    get_filters = share(spark, filters)
    return map_text_slices(lambda texts: get_filters().identify(texts), _VERDICT)


def _ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams and the n-gram count per word, for each n-gram order.

    Only letters and their combining marks are used. Spaces on either side mark word boundaries.
    """
    letters = pc.replace_substring_regex(vocabulary, r"^\P{L}+|\p{N}+", "")
    joined = " ".join(["", *letters.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    is_space = code_points == ord(" ")
    word_idx = np.cumsum(is_space) - 1
    rolling_hash = code_points
    for order in range(1, min(max(_ORDERS), len(code_points)) + 1):
        if order > 1:
            rolling_hash = rolling_hash[:-1] * GOLDEN_GAMMA + code_points[order - 1 :]
        if order in _ORDERS:
            start_word_idx = word_idx[: len(rolling_hash)]
            within_word = (
                ~is_space if order == 1 else start_word_idx == word_idx[order - 2 : -1]
            )
            yield rolling_hash[within_word], np.bincount(
                start_word_idx[within_word], minlength=len(vocabulary)
            )


def _stripe_layout(n_slots: int) -> tuple[int, int]:
    """Return the stripe count and stripe size needed to hold at least ``n_slots`` slots."""
    return math.ceil(n_slots / _STRIPE_SLOTS), min(n_slots, _STRIPE_SLOTS)


def _hash_slots(ngrams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Compute each n-gram's slot indices by double hashing within its stripe."""
    n_stripes, stripe_size = _stripe_layout(n_slots)
    stripe_start = ngrams.view(np.int64) % n_stripes * stripe_size
    h1, h2 = mix64(ngrams).view(np.uint32).reshape(-1, 2).T
    return (
        stripe_start + (h1 + np.uint32(probe) * h2) % np.uint32(stripe_size)
        for probe in range(_PROBES)
    )


def _sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), "doc_id", "text"
    ).dropna(subset="lang")
    row_counts = valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    row_counts = labelled_df.sparkSession.createDataFrame(
        row_counts, "lang string, size long"
    )
    return (
        valid_df.join(F.broadcast(row_counts), "lang")
        .filter(F.pmod(F.xxhash64("doc_id", "text"), "size") < max_rows)
        .select("lang", sanitized_text().alias("text"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, pre-aggregating across text slices in a fixed-size buffer."""
    buffered: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                buffered += _slice_counts(texts[text_slice], language)
                if sum(map(len, buffered)) > _BUFFERED_NGRAMS:
                    yield from _merge_counts(buffered)
                    buffered = []
    if buffered:
        yield from _merge_counts(buffered)


def _slice_counts(texts: pa.Array, language: pa.Scalar) -> Iterator[pa.Table]:
    words = split_words(texts)
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    for ngrams, sizes in _ngrams(words.vocabulary):
        encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
        n = np.bincount(encoded.indices, np.repeat(word_counts, sizes)).astype(np.int64)
        yield pa.table(
            {"lang": pa.repeat(language, len(n)), "ngram": encoded.dictionary, "n": n}
        )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()


def _select_filter_ngrams(
    counts: DataFrame, totals: dict[str, int], min_count: int, typical: float
) -> DataFrame:
    totals_df = counts.sparkSession.createDataFrame(
        totals.items(), "lang string, total long"
    )
    return (
        counts.filter(F.col("n") >= min_count)
        .join(F.broadcast(totals_df), "lang")
        .select("lang", "ngram", (F.col("n") / F.col("total")).alias("rate"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(F.col("rate") >= typical * F.col("highest"))
        .select("lang", "ngram")
    )


def _build_stripes(filter_ngrams: DataFrame, n_slots: int) -> DataFrame:
    """Build the packed Bloom filter bits for each ``lang`` and ``stripe``."""
    n_stripes, stripe_size = _stripe_layout(n_slots)

    def build_stripe(group: pa.Table) -> pa.Table:
        bits = np.zeros(stripe_size, bool)
        for slot_idx in _hash_slots(
            group["ngram"].to_numpy().astype(np.uint64), stripe_size
        ):
            bits[slot_idx] = True
        packed = pa.array([np.packbits(bits).tobytes()])
        return group.select(["lang", "stripe"])[:1].append_column("bits", packed)

    striped_df = filter_ngrams.withColumn("stripe", F.pmod("ngram", F.lit(n_stripes)))
    schema = "lang string, stripe long, bits binary"
    return striped_df.groupBy("lang", "stripe").applyInArrow(build_stripe, schema)
