"""Match outcome classifier: home win, draw or away win."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.probability import row_log_loss
from matchlytics.models.boosting import (
    TREE_INPUTS,
    VECTOR,
    Boosting,
    margin_to_probability,
    feature_vector,
    fit_ensembles,
    fit_leaf_sizes,
    staged_margins,
    tree_inputs,
    weighted_examples,
)
from matchlytics.models.leaf_lookup import LeafLookup, leaf_lookup
from matchlytics.operators.features import model_input
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.schemas import FEATURES, PROBABILITIES
from matchlytics.sources import folders
from matchlytics.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Candidate minimum leaf sizes, as multiples of the square root of the number of matches.
_LEAF_FACTORS = (0.5, 2, 8)
_VALIDATION_SLICES = 5
# Trial fits divide the number of rounds by this factor and raise the learning rate to compensate.
_TRIAL_STRIDE = 10
_MAX_TRIAL_RATE = 0.5

_DESCRIPTION = "_description.json"
_PIPELINE_FOLDERS = ("metadata", "stages")
_FIRST_ENSEMBLE_STAGE = 2


@dataclass(frozen=True)
class OutcomeModel:
    """One boosted ensemble per outcome, plus the feature medians of the training set."""

    ensembles: list[GBTClassificationModel]
    settings: Boosting
    typical: list[float]
    lookup: LeafLookup | None = None

    def in_bulk(self) -> "OutcomeModel":
        """Return a copy for batch scoring, so ``predict_proba`` uses the vectorised leaf lookup.

        Trees are summed in a different order than in MLlib, so floating-point rounding may differ.
        """
        return replace(self, lookup=self.lookup or leaf_lookup(self.ensembles))


def fit_outcome_model(
    train: DataFrame, settings: Boosting = Boosting()
) -> OutcomeModel:
    """Fit the model on the five features and the ``result`` label, scanning ``train`` once."""
    with scratch_scope(train.sparkSession):
        examples = weighted_examples(train)
        median_exprs = (F.percentile_approx(name, 0.5) for name in FEATURES)
        medians, min_leaf = run_concurrently(
            train.sparkSession,
            lambda: list(examples.agg(*median_exprs).first()),
            lambda: settings.min_leaf or choose_min_leaf(examples, settings),
        )
        settings = replace(settings, min_leaf=min_leaf)
        return OutcomeModel(fit_ensembles(examples, settings), settings, medians)


def choose_min_leaf(examples: DataFrame, settings: Boosting = Boosting()) -> int:
    """Return the minimum leaf size whose short trial fit has the lowest validation log-loss.

    The validation set is a deterministic fifth of the training ``weighted_examples``, so no test
    data leaks in. Matches with identical features fall in the same fold. The largest leaf size
    wins ties, and is also used if there is too little data for a validation set.
    """
    fold = F.pmod(F.xxhash64(F.lit("validation"), *FEATURES), F.lit(_VALIDATION_SLICES))
    # Pseudo-observations (fractional weights) stay in the training set, so it is never empty.
    is_holdout = (fold == 0) & (F.col("weight") % 1 == 0)
    n_matches, n_holdout = examples.agg(F.sum("weight"), F.count_if(is_holdout)).first()
    sizes = sorted(
        {math.ceil(factor * n_matches**0.5) for factor in _LEAF_FACTORS}, reverse=True
    )
    if not n_holdout:
        return sizes[0]

    rounds = math.ceil(settings.rounds / _TRIAL_STRIDE)
    learning_rate = min(_MAX_TRIAL_RATE, settings.rate * settings.rounds / rounds)
    trial_settings = replace(settings, rounds=rounds, rate=learning_rate)

    def evaluate(ensembles: list[GBTClassificationModel]) -> float:
        model = OutcomeModel(ensembles, trial_settings, []).in_bulk()
        mean_loss = F.sum(row_log_loss("result") * F.col("weight")) / F.sum("weight")
        return round(
            predict_proba(model, examples.filter(is_holdout)).agg(mean_loss).first()[0],
            9,
        )

    fits = fit_leaf_sizes(examples.filter(~is_holdout), trial_settings, sizes)
    losses = run_concurrently(
        examples.sparkSession, *(partial(evaluate, fit) for fit in fits)
    )
    log.info("Validation log-loss by least leaf size: %s", dict(zip(sizes, losses)))
    return sizes[losses.index(min(losses))]


def predict_proba(model: OutcomeModel, features: DataFrame) -> DataFrame:
    """Add the probabilities ``p_away``, ``p_draw`` and ``p_home``, normalised to sum to 1."""
    if model.lookup:
        scored = features.withColumn(
            "_margins", model.lookup.margins(tree_inputs(), PROBABILITIES)
        )
        probs = {
            name: margin_to_probability(F.col("_margins")[name])
            for name in PROBABILITIES
        }
        return _normalize_probabilities(scored.withColumns(probs).drop("_margins"))
    scored = features.select("*", feature_vector())
    for name, ensemble in zip(PROBABILITIES, model.ensembles):
        scored = _with_probability_col(ensemble, name).transform(scored)
    probs = {name: vector_to_array(F.col(name))[1] for name in PROBABILITIES}
    return _normalize_probabilities(scored.drop(VECTOR).withColumns(probs))


def staged_proba(
    model: OutcomeModel, features: DataFrame, rounds: Sequence[int]
) -> DataFrame:
    """Return each row once per ``n_rounds``, with the probabilities after that many rounds.

    The trees are traversed once, regardless of how many stages are requested.
    """
    if not all(0 < n_rounds <= model.settings.rounds for n_rounds in rounds):
        raise ValueError(
            f"The model has {model.settings.rounds} rounds; cannot stop at {rounds}"
        )
    scored, rounds, margins = (
        features.select("*", feature_vector()),
        sorted(set(rounds)),
        {},
    )
    for name, ensemble in zip(PROBABILITIES, model.ensembles):
        scored = _with_probability_col(ensemble, "").setLeafCol(name).transform(scored)
        margins[name] = staged_margins(ensemble, name, rounds)
    stages = scored.drop(VECTOR).withColumns(margins)
    stages = stages.select("*", F.posexplode(F.lit(rounds)).alias("_stage", "n_rounds"))
    probs = {
        name: margin_to_probability(F.col(name)[F.col("_stage")])
        for name in PROBABILITIES
    }
    return _normalize_probabilities(stages.withColumns(probs).drop("_stage"))


def as_pipeline(model: OutcomeModel) -> PipelineModel:
    """Export ``predict_proba`` as built-in Spark ML stages with no dependency on this library."""
    inputs = {f"_input_{i}": model_input(*spec) for i, spec in enumerate(TREE_INPUTS)}
    imputed_sql = ", ".join(f"{expr} AS {name}" for name, expr in inputs.items())
    prob_cols = [f"_{name}" for name in PROBABILITIES]
    # Spark SQL cannot index a vector, so parse its string form, which keeps full precision.
    probs_sql = ", ".join(
        f"from_json(string({col}), 'array<double>')[1]" for col in prob_cols
    )
    subquery = f"SELECT *, array({probs_sql}) AS _c FROM __THIS__"
    normalized = (
        f"_c[{i}] / (_c[0] + _c[1] + _c[2]) AS {p}" for i, p in enumerate(PROBABILITIES)
    )
    temp_cols = ", ".join([*inputs, VECTOR, *prob_cols, "_c"])
    output_sql = (
        f"SELECT * EXCEPT ({temp_cols}), {', '.join(normalized)} FROM ({subquery})"
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {imputed_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(inputs), outputCol=VECTOR),
            *map(_with_probability_col, model.ensembles, prob_cols),
            SQLTransformer(statement=output_sql),
        ]
    )


def save_model(model: OutcomeModel, path: str) -> None:
    """Save the model, replacing ``path`` only after the write completes.

    ``PipelineModel.load(path)`` can also load it, to map the five features to probabilities.
    """
    spark = SparkSession.active()
    with folders.replacing(spark, path, _PIPELINE_FOLDERS) as staging_path:
        as_pipeline(model).write().overwrite().save(staging_path)
        metadata = json.dumps(
            {"settings": asdict(model.settings), "typical": model.typical}
        )
        folders.write_note(spark, f"{staging_path}/{_DESCRIPTION}", metadata)
        folders.mark(spark, staging_path)


def load_model(spark: SparkSession, path: str) -> OutcomeModel:
    """Load the last model fully written by ``save_model`` into memory."""
    path = folders.resolve_readable_path(spark, path)
    if not (
        folders.has_marker(spark, path)
        and folders.exists(spark, f"{path}/{_DESCRIPTION}")
    ):
        raise FileNotFoundError(f"{path} holds no completely saved model")
    metadata = json.loads(folders.read_text_file(spark, f"{path}/{_DESCRIPTION}"))
    ensembles = PipelineModel.load(path).stages[_FIRST_ENSEMBLE_STAGE:-1]
    return OutcomeModel(
        ensembles, Boosting(**metadata["settings"]), metadata["typical"]
    )


def saved_trees(spark: SparkSession, path: str) -> DataFrame:
    """Return every tree node of a saved model. A row goes to ``left_node`` if its feature is at
    most ``threshold``, and to ``missing_node`` if it is missing. Leaves have only a ``value``.
    """
    stages_path = (
        f"{folders.escape_glob(folders.resolve_readable_path(spark, path))}/stages"
    )
    nodes = spark.read.parquet(f"{stages_path}/*/data")
    stage = F.regexp_extract(
        "_metadata.file_path", r"/(\d+)_[^/]+/data/[^/]+$", 1
    ).cast("int")
    feature, fill_value = (
        F.get(F.lit(list(column)), "nodeData.split.featureIndex")
        for column in zip(*TREE_INPUTS)
    )
    threshold = F.get("nodeData.split.leftCategoriesOrThreshold", 0)
    left, right = (
        F.expr(f"nullif(nodeData.{side}Child, -1)") for side in ("left", "right")
    )
    return nodes.select(
        F.get(F.lit(PROBABILITIES), stage - _FIRST_ENSEMBLE_STAGE).alias("ensemble"),
        F.col("treeID").alias("tree_no"),
        F.col("nodeData.id").alias("node_no"),
        feature.alias("feature"),
        threshold.alias("threshold"),
        left.alias("left_node"),
        right.alias("right_node"),
        F.when(fill_value <= threshold, left).otherwise(right).alias("missing_node"),
        F.col("nodeData.prediction").alias("value"),
    )


def _normalize_probabilities(df: DataFrame) -> DataFrame:
    total = sum(map(F.col, PROBABILITIES))
    return df.withColumns({name: F.col(name) / total for name in PROBABILITIES})


def _with_probability_col(
    ensemble: GBTClassificationModel, name: str
) -> GBTClassificationModel:
    """Return a copy that outputs only its probability vector, in column ``name``."""
    disabled_outputs = {ensemble.rawPredictionCol: "", ensemble.predictionCol: ""}
    return ensemble.copy({**disabled_outputs, ensemble.probabilityCol: name})
