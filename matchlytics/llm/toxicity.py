"""Score text toxicity with a k-nearest-neighbour classifier over labelled examples.

The TF-IDF vocabulary contains every word in the examples. Toxic and non-toxic texts differ in only
a few words, so plain cosine similarity would be dominated by topic. Discriminative terms, those
strongly associated with the toxic label, are therefore boosted. A block-max inverted index finds
the exact nearest neighbours. Their votes are weighted by distance and converted to a probability
by Platt scaling, fitted on leave-one-out votes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchlytics.llm.arrays import sizes_to_offsets, flat, lists, segment_sums
from matchlytics.llm.block_max import BlockMaxIndex
from matchlytics.llm.sharing import MAX_MODEL_BYTES, share
from matchlytics.llm.text import (
    map_text_slices,
    iter_text_slices,
    split_words,
    sanitized_text,
)
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.sources.scratch import materialize, scratch_scope

# Each posting takes up to eight bytes in the broadcast model.
MAX_POSTINGS = MAX_MODEL_BYTES // 8

# One-sided 99% confidence.
_CONFIDENCE_Z = 2.33
_MIN_LIFT = 0.25
# For terms above this document frequency, the index uses upper bounds instead of scanning postings.
_COMMON_SHARE = 1 / 4
_MIN_DISTANCE = 0.05
_PRIOR_VOTES = 0.5
_VECTOR_TYPE = "struct<terms: array<int>, weights: array<float>>"
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "evidence": pa.list_(_EVIDENCE_TYPE),
    }
)


@dataclass(frozen=True)
class WeightedVocabulary:
    """The training vocabulary, as sorted 64-bit ``hashes`` and their term ids (``numbers``).

    Discriminative terms (``telling``) get the lowest ids, and each has a ``strength`` of at most 1.
    The remaining terms follow in ascending order of document frequency.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    idf: np.ndarray
    telling: pa.Array
    strength: np.ndarray
    common_from: int
    emphasis: float

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse TF-IDF vectors as sorted term ids, L2-normalised weights and row offsets.

        Discriminative terms are boosted by adding a vector whose norm is ``emphasis`` times their
        maximum strength in the text, so no amount of other text can dilute them.
        """
        terms, counts, offsets = self._bags(texts)
        weights = _l2_normalize((1 + np.log(counts)) * self.idf[terms], offsets)
        boost_idx = np.flatnonzero(terms < len(self.telling))
        strength = self.strength[terms[boost_idx]]
        boost_offsets = np.searchsorted(boost_idx, offsets)
        max_strength = strength[np.repeat(boost_offsets[:-1], np.diff(boost_offsets))]
        weights[boost_idx] += (
            self.emphasis
            * max_strength
            * _l2_normalize(weights[boost_idx] * strength, boost_offsets)
        )
        return terms, _l2_normalize(weights, offsets).astype(np.float32), offsets

    def _bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        left, right = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        term_ids = np.full(len(hashes), -1, np.int32)
        term_ids[left < right] = self.numbers[left[left < right]]
        terms = term_ids[inverse][words.codes]
        pairs, counts = np.unique(
            (words.owners() << 32 | terms)[terms >= 0], return_counts=True
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return (pairs & 0xFFFFFFFF).astype(np.int32), counts, offsets


@dataclass(frozen=True)
class ExampleVoter:
    """A k-NN classifier that indexes each distinct vector once, with its minimum id and counts.

    ``base_rate`` is the toxic rate among examples with none of the discriminative ``terms``.
    ``on_workers`` returns the copy that was broadcast for calibration, so scoring can reuse it.
    """

    space: WeightedVocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    base_rate: float
    k: int
    slope: float = 1.0
    intercept: float = 0.0
    on_workers: Callable[[], "ExampleVoter"] | None = None

    @property
    def terms(self) -> pa.Array:
        """The discriminative terms, in descending order of strength."""
        return self.space.telling

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k + 1`` nearest vectors (one extra for leave-one-out) and their cosines."""
        return self.index.top(terms, weights, self.k + 1)

    def log_odds(
        self, cosines: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
    ) -> float:
        """Return the log-odds vote of the ``k`` nearest examples and any with identical vectors."""
        weights = cosines**2 / (1 + _MIN_DISTANCE - cosines)
        weights[np.cumsum(n_examples) - n_examples >= self.k] = 0
        toxic_votes = weights @ n_toxic + _PRIOR_VOTES * self.base_rate
        non_toxic_votes = weights @ (n_examples - n_toxic) + _PRIOR_VOTES * (
            1 - self.base_rate
        )
        return math.log(toxic_votes / non_toxic_votes)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return a prediction for each text. See ``score_toxicity`` for the fields."""
        terms, weights, offsets = self.space.vectors(texts)
        spans = map(slice, offsets, offsets[1:])
        return pa.array(
            [self._verdict(terms[span], weights[span]) for span in spans],
            _PREDICTION_TYPE,
        )

    def _verdict(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        neighbours, cosines = (
            array[: self.k] for array in self.nearest(terms, weights)
        )
        n_examples = self.n_examples[neighbours]
        n_toxic = self.n_toxic[neighbours]
        logit = (
            self.slope * self.log_odds(cosines, n_examples, n_toxic) + self.intercept
        )
        toxic_rates = n_toxic / n_examples
        evidence = zip(
            self.doc_ids[neighbours].tolist(), cosines.tolist(), toxic_rates.tolist()
        )
        matched_terms = self.terms.take(terms[terms < len(self.terms)]).to_pylist()
        return 1 / (1 + math.exp(-logit)), matched_terms, list(evidence)


def fit_knn_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int = 15,
    max_examples: int = 5_000,
    emphasis: float = 4.0,
) -> ExampleVoter:
    """Fit a k-NN classifier on ``docs`` joined by ``doc_id`` to binary ``toxic`` labels.

    The index is broadcast to every worker and search cost is linear in its size, so training uses
    only the ``max_examples`` labelled ids with the smallest hashes, keeping all of their words.
    ``emphasis`` controls the boost for discriminative terms; 0 gives plain TF-IDF cosine
    similarity.

    Labels other than 0 or 1, null ids and other columns are ignored. An id with conflicting labels
    is treated as toxic, and examples are deduplicated by text and label. With no examples, every
    text scores 0.5.
    """
    if k < 1 or max_examples < 0 or emphasis < 0:
        raise ValueError(
            "k must be positive, and max_examples and emphasis must not be negative"
        )
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
            "digest", F.xxhash64("text")
        )
        examples = materialize(
            top_n_per_group(labelled, ["digest", "toxic"], ["doc_id"]).drop("digest")
        )
        n_examples, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()

        vocab = _fit_vocabulary(
            examples, n_examples, n_toxic / max(n_examples, 1), emphasis
        )
        vectors = materialize(_vectorize_examples(examples, vocab))
        classifier = _build_knn_classifier(vectors, vocab, k)
        pa.default_memory_pool().release_unused()
        return _calibrate_classifier(classifier, vectors)


def score_toxicity(docs: DataFrame, classifier: ExampleVoter) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], discriminative ``terms`` and ``evidence``.

    ``evidence`` lists the nearest examples as ``(doc_id, cosine, toxic)``, with ties broken by the
    smaller id. Cosine similarity is computed on the boosted vectors. A text has no neighbours only
    if it shares no word with any example, such as a null or empty text. Its score then falls back
    to the base rate of the examples with no discriminative terms.

    Rows are scored independently without a shuffle, so duplicate rows and null ids are preserved,
    and empty input produces empty output. Other columns are ignored. Texts are never split, so
    memory use is proportional to text length.
    """
    get_model = classifier.on_workers or share(docs.sparkSession, classifier)
    calibration = {"slope": classifier.slope, "intercept": classifier.intercept}
    schema = from_arrow_type(_PREDICTION_TYPE).simpleString()
    prediction = map_text_slices(
        lambda texts: replace(get_model(), **calibration).judge(texts), schema
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _l2_normalize(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return weights / np.repeat(
        np.sqrt(segment_sums(weights**2, offsets)), np.diff(offsets)
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in iter_text_slices(batch["text"], 8 << 20):
            words = split_words(batch["text"][span])
            pairs = pc.unique(words.owners() << 32 | words.codes).to_numpy()
            terms = pairs & 0xFFFFFFFF
            toxic = batch["toxic"][span].to_numpy()[pairs >> 32]
            counts = {
                "n": np.bincount(terms),
                "n_toxic": np.bincount(terms, toxic).astype(np.int64),
            }
            hashes = words.hashes().view(np.int64)
            yield pa.record_batch({"term": words.vocabulary, "hash": hashes, **counts})


def _fit_vocabulary(
    examples: DataFrame, n_examples: int, toxic_rate: float, emphasis: float
) -> WeightedVocabulary:
    """Assign a term id and weight to every word in the examples.

    A term is discriminative if the Wilson lower bound of its toxic rate is well above the overall
    rate. Its strength is the squared lift, which down-weights the many rare words that co-occur
    with an insult by chance.
    """
    n = F.col("n")
    n_toxic = F.col("n_toxic")
    z = _CONFIDENCE_Z
    lower_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    is_discriminative = lower_bound > toxic_rate + _MIN_LIFT * (1 - toxic_rate)
    is_discriminative &= F.lit(toxic_rate < 1)
    counts = materialize(
        examples.mapInArrow(
            _document_frequencies, "term string, hash long, n long, n_toxic long"
        )
        .groupBy("term", "hash")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    )
    if (counts.agg(F.sum("n")).first()[0] or 0) > MAX_POSTINGS:
        raise ValueError("The examples do not fit in memory; lower max_examples.")

    boosted_terms = (
        counts.where(is_discriminative).withColumn("at_least", lower_bound).toArrow()
    )
    boosted_terms = boosted_terms.sort_by(
        [("at_least", "descending"), ("term", "ascending")]
    )
    other_terms = counts.where(~is_discriminative).select("hash", "n").toArrow()
    other_terms = other_terms.sort_by([("n", "ascending"), ("hash", "ascending")])
    hashes, doc_freq = (
        np.append(boosted_terms[name], other_terms[name]) for name in ("hash", "n")
    )
    term_ids = np.argsort(hashes.view(np.uint64)).astype(np.int32)
    return WeightedVocabulary(
        hashes.view(np.uint64)[term_ids],
        term_ids,
        np.log((1 + n_examples) / doc_freq).astype(np.float32),
        boosted_terms["term"].combine_chunks(),
        ((boosted_terms["at_least"].to_numpy() - toxic_rate) / (1 - toxic_rate)) ** 2,
        len(boosted_terms)
        + int((other_terms["n"].to_numpy() <= _COMMON_SHARE * n_examples).sum()),
        emphasis,
    )


def _vectorize_examples(examples: DataFrame, vocab: WeightedVocabulary) -> DataFrame:
    get_vocab = share(examples.sparkSession, vocab)

    def vectorize(texts: pa.Array) -> pa.Array:
        terms, weights, offsets = get_vocab().vectors(texts)
        columns = [lists(terms, offsets), lists(weights, offsets)]
        return pa.StructArray.from_arrays(columns, ["terms", "weights"])

    return (
        examples.select(
            "doc_id", "toxic", map_text_slices(vectorize, _VECTOR_TYPE).alias("vector")
        )
        .groupBy("vector.terms", "vector.weights")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_examples"),
            F.sum("toxic").alias("n_toxic"),
        )
    )


def _build_knn_classifier(
    vectors: DataFrame, vocab: WeightedVocabulary, k: int
) -> ExampleVoter:
    # Sparser vectors have larger weights, so sorting by size tightens the block-max bounds.
    is_unboosted = F.forall("terms", lambda term: term >= len(vocab.telling))
    annotated = vectors.withColumns({"size": F.size("terms"), "plain": is_unboosted})
    table = annotated.orderBy("size", "doc_id").toArrow()
    columns = "size", "plain", "doc_id", "n_examples", "n_toxic"
    sizes, is_unboosted, doc_ids, n_examples, n_toxic = (
        table[name].to_numpy() for name in columns
    )
    terms = flat(table["terms"])
    weights = flat(table["weights"])
    del table
    offsets = sizes_to_offsets(sizes)
    index = BlockMaxIndex(
        terms, weights, offsets, common_from=vocab.common_from, ids=doc_ids
    )
    base_rate = (n_toxic[is_unboosted].sum() + 0.5) / (
        n_examples[is_unboosted].sum() + 1
    )
    return ExampleVoter(vocab, index, doc_ids, n_examples, n_toxic, base_rate, k)


def _calibrate_classifier(classifier: ExampleVoter, vectors: DataFrame) -> ExampleVoter:
    """Calibrate the classifier with Platt scaling on leave-one-out votes."""
    get_model = share(vectors.sparkSession, classifier)

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = get_model()
        for batch in batches:
            votes = []
            rows = batch.drop_columns(["terms", "weights"]).to_pylist()
            for row, terms, weights in zip(rows, batch["terms"], batch["weights"]):
                neighbours, cosines = model.nearest(
                    terms.values.to_numpy(), weights.values.to_numpy()
                )
                is_self = model.doc_ids[neighbours] == row["doc_id"]
                for label, n in enumerate(
                    [row["n_examples"] - row["n_toxic"], row["n_toxic"]]
                ):
                    n_examples = model.n_examples[neighbours] - is_self
                    n_toxic = (model.n_toxic[neighbours] - label * is_self).clip(
                        0, n_examples
                    )
                    logit = round(model.log_odds(cosines, n_examples, n_toxic), 2)
                    votes.append({"odds": logit, "label": label, "n": n})
            yield pa.RecordBatch.from_pylist(votes)

    votes = repartition_by_keys(vectors, ["doc_id"]).mapInArrow(
        score_leave_one_out, "odds double, label long, n long"
    )
    logits, labels, n = (
        np.array(votes.groupBy("odds", "label").sum("n").collect()).reshape(-1, 3).T
    )

    # A unit-variance prior regularises the fit towards the identity when there are few examples.
    # Each step uses an upper bound on the Hessian of the loss, so it never overshoots.
    design = np.column_stack([logits, np.ones_like(logits)])
    prior_mean = np.array([1.0, 0.0])
    inv_hessian = np.linalg.inv(design.T * n / 4 @ design + np.eye(2))
    coefs = prior_mean
    for _ in range(2000):
        residuals = labels - 1 / (1 + np.exp(-design @ coefs))
        coefs = coefs + inv_hessian @ (design.T @ (n * residuals) + prior_mean - coefs)
    return replace(
        classifier, slope=max(coefs[0], 0.0), intercept=coefs[1], on_workers=get_model
    )
