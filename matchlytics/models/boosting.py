"""Gradient-boosted trees as Spark MLlib models, with a one-vs-rest ensemble per outcome.

MLlib trees do not support missing values, so the rank gap is included three times, with missing
values imputed as no gap, as a low sentinel and as a high sentinel (Twala, Jones & Hand, 2008). By
choosing a copy, each split learns a default direction for matches without ranks. Ties go to the
first split, so a model trained without such matches treats their teams as equally ranked.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.models.tree_export import as_ensemble
from matchlytics.models.tree_growth import GrowthConfig, EnsembleSpec, grow_trees
from matchlytics.operators.features import (
    COLD_START_DEFAULTS,
    FEATURE_DEFAULTS,
    assemble_features,
    model_input,
)
from matchlytics.operators.split import SEED
from matchlytics.scaling.concurrency import run_concurrently
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import FEATURES, OUTCOMES
from matchlytics.sources.scratch import materialize

VECTOR = "_features"

# Limits the split candidates per feature; a typical value for histogram-based boosting.
_MAX_BINS = 256
# Higher-cardinality features are grouped into this many value ranges before choosing splits.
_MAX_RUNS = _MAX_BINS**2
# Missing-value sentinel. Even half of it, where its threshold falls, exceeds any ``model_input``.
_BEYOND = 1e305


class TreeInput(NamedTuple):
    """One element of the feature vector: a feature name and the value to impute if missing."""

    feature: str
    if_missing: float


TREE_INPUTS = [
    *(TreeInput(name, FEATURE_DEFAULTS[name]) for name in FEATURES),
    TreeInput("rank_gap", -_BEYOND),
    TreeInput("rank_gap", _BEYOND),
]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting.

    Each of ``rounds`` adds one tree per outcome, with maximum ``depth`` and learning ``rate``.
    The trees are fitted on a seeded sample of about ``max_rows`` distinct labelled rows, or on all
    rows if within that limit. Each leaf holds at least ``min_leaf`` matches, a minimum capped at a
    quarter of all matches. If unset, ``min_leaf`` is tuned by validation and recorded in the fitted
    model's settings.
    """

    rounds: int = 200
    depth: int = 4
    rate: float = 0.05
    max_rows: int = 50_000_000
    min_leaf: int | None = None

    def __post_init__(self) -> None:
        if any(value is not None and value <= 0 for value in astuple(self)):
            raise ValueError(f"Boosting settings must be positive: {self}")


def tree_inputs() -> list[Column]:
    """Return the ``TREE_INPUTS`` as columns of finite doubles."""
    return [F.expr(model_input(*tree_input)) for tree_input in TREE_INPUTS]


def feature_vector() -> Column:
    """Assemble the ``TREE_INPUTS`` into an MLlib vector."""
    return array_to_vector(F.array(*tree_inputs())).alias(VECTOR)


def weighted_examples(labelled: DataFrame) -> DataFrame:
    """Materialise the distinct rows of features and ``result``, with their count as ``weight``.

    A missing rank gap stays null. One low-weight synthetic match per outcome is added so that a
    model can be fitted even on empty input.
    """
    observed = labelled.select(
        *assemble_features(COLD_START_DEFAULTS), "result", F.lit(1.0).alias("weight")
    )
    synthetic = labelled.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        *(F.lit(FEATURE_DEFAULTS[name]) for name in FEATURES),
        F.col("id").cast("int"),
        F.lit(2**-10),
    )
    grouped = observed.union(synthetic).groupBy(*FEATURES, "result")
    return materialize(grouped.agg(F.sum("weight").alias("weight")))


def fit_ensembles(
    examples: DataFrame, settings: Boosting
) -> list[GBTClassificationModel]:
    """Fit all one-vs-rest ensembles together on ``weighted_examples``. ``min_leaf`` must be set.

    The loss, splits and leaf values match MLlib's ``GBTClassifier``. It neither regularises leaf
    values nor applies the learning rate to the first tree, so leaves that are too small overfit
    and produce overconfident predictions.
    """
    return fit_leaf_sizes(examples, settings, [settings.min_leaf])[0]


def fit_leaf_sizes(
    examples: DataFrame, settings: Boosting, min_leaf_sizes: Sequence[int]
) -> list[list[GBTClassificationModel]]:
    """Fit like ``fit_ensembles`` for each minimum leaf size, sharing binning and data passes."""
    spark = examples.sparkSession
    n_rows, n_matches = examples.agg(F.count("*"), F.sum("weight")).first()
    leaf_fractions = [min(0.25, size / n_matches) for size in min_leaf_sizes]
    key_cols = [*FEATURES, "result"]
    sample = examples.where(
        F.pmod(F.xxhash64(F.lit(SEED), *key_cols), F.lit(n_rows)) < settings.max_rows
    )

    ranges = _feature_value_ranges(sample)
    candidates = [
        (input_idx, threshold)
        for input_idx, (name, fill_value) in enumerate(TREE_INPUTS)
        for threshold in _split_thresholds(
            ranges[name], fill_value, min(n_rows, _MAX_BINS)
        )
    ]
    edges = {
        name: np.unique(
            [edge for i, edge in candidates if TREE_INPUTS[i].feature == name]
        )
        for name in FEATURES
    }

    def get_left_bin_range(input_idx: int, threshold: float) -> tuple[int, int, int]:
        name, fill_value = TREE_INPUTS[input_idx]
        return (
            FEATURES.index(name),
            fill_value > threshold,
            edges[name].searchsorted(threshold) + 2,
        )

    tree_weights = [1.0, *[settings.rate] * (settings.rounds - 1)]
    total_weight = float(ranges[FEATURES[0]][:, 2].sum())
    grid = [(fraction, result) for fraction in leaf_fractions for result in OUTCOMES]
    growth_config = GrowthConfig(
        [len(feature_edges) + 2 for feature_edges in edges.values()],
        *np.array([get_left_bin_range(*split) for split in candidates], np.uint16)
        .reshape(-1, 3)
        .T,
        targets=[
            EnsembleSpec(result, settings.depth, fraction * total_weight)
            for fraction, result in grid
        ],
        tree_weights=tree_weights,
        total_weight=total_weight,
    )
    base_params = {
        "featuresCol": VECTOR,
        "maxIter": settings.rounds,
        "maxDepth": settings.depth,
        "stepSize": float(settings.rate),
        "maxBins": _MAX_BINS,
        "seed": SEED,
    }
    param_maps = (
        {**base_params, "minWeightFractionPerNode": fraction} for fraction, _ in grid
    )
    export_tasks = (
        partial(
            as_ensemble,
            spark,
            trees,
            tree_weights,
            candidates,
            len(TREE_INPUTS),
            params,
        )
        for trees, params in zip(
            grow_trees(_aggregate_by_bins(sample, edges), growth_config), param_maps
        )
    )
    ensembles = run_concurrently(spark, *export_tasks)
    n_outcomes = len(OUTCOMES)
    return [
        ensembles[start : start + n_outcomes]
        for start in range(0, len(ensembles), n_outcomes)
    ]


def _feature_value_ranges(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return the min, max and weight of each value range per feature. NaN marks missing values."""
    values = examples.unpivot("weight", FEATURES, "feature", "value").fillna(
        {"value": math.nan}
    )
    counts = materialize(
        values.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
    )
    cardinalities = dict(counts.groupBy("feature").count().collect())
    ranges = counts.selectExpr("feature", "value AS least", "value AS most", "weight")
    if (max_cardinality := max(cardinalities.values())) > _MAX_RUNS:
        range_sizes = (
            item
            for name, n in cardinalities.items()
            for item in (name, math.ceil(n / _MAX_RUNS))
        )
        range_id = F.ceil(
            F.col("place") / F.create_map(*map(F.lit, range_sizes))[F.col("feature")]
        )
        ranges = (
            with_row_numbers(counts, ["feature"], {"place": ["value"]}, max_cardinality)
            .groupBy("feature", range_id, F.isnan("value"))
            .agg(
                *map(
                    F.expr,
                    ("min(value) least", "max(value) most", "sum(weight) weight"),
                )
            )
            .select(*ranges.columns)
        )
    ranges_pdf = ranges.toArrow().to_pandas().set_index("feature")
    return {name: ranges_pdf.loc[[name]].to_numpy() for name in FEATURES}


def _split_thresholds(
    ranges: np.ndarray, fill_value: float, n_bins: int
) -> list[float]:
    """Return the midpoints between ranges, or those nearest the weighted quantiles if too many."""
    mins, maxs, weights = np.nan_to_num(ranges, nan=fill_value).T
    starts, range_ids = np.unique(mins, return_inverse=True)
    ends = starts.copy()
    np.maximum.at(ends, range_ids, maxs)
    midpoints = ((ends[:-1] + starts[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    cum_weights = np.bincount(range_ids, weights).cumsum().tolist()
    thresholds = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target = cum_weights[-1] / n_bins * (len(thresholds) + 1)
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
    return thresholds


def _aggregate_by_bins(examples: DataFrame, edges: dict[str, np.ndarray]) -> DataFrame:
    """Sum each outcome's weight per combination of bins. Bin 0 holds missing values, and all other
    bins include their upper edge.
    """
    inputs = {f"_{name}": F.coalesce(name, F.lit(-math.inf)) for name in FEATURES}
    splits = [
        [-math.inf, -_BEYOND, *np.nextafter(edges[name], math.inf).tolist(), math.inf]
        for name in FEATURES
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(inputs), outputCols=FEATURES
    )
    binned = bucketizer.transform(examples.withColumns(inputs).drop(*FEATURES))
    weights = (
        F.expr(f"sum(if(result = {label}, weight, 0)) AS weight_{label}")
        for label in OUTCOMES
    )
    bins = (F.col(name).cast("short").alias(name, metadata={}) for name in FEATURES)
    return materialize(binned.groupBy(*bins).agg(*weights))


def staged_margins(
    ensemble: GBTClassificationModel, leaf_col: str, rounds: Sequence[int]
) -> Column:
    """Compute a row's margin at each round count in ``rounds`` from the ensemble's ``leafCol``.

    MLlib indexes a tree's leaves in the order they appear in ``toDebugString``.
    """
    trees = re.split(r"Tree \d+ \(weight", ensemble.toDebugString)[1:]
    leaf_values = [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        for tree, weight in zip(trees, ensemble.treeWeights, strict=True)
    ]
    flat_values = np.concatenate(leaf_values)
    offsets = np.cumsum([0, *map(len, leaf_values[:-1])])
    stages = np.minimum(rounds, len(trees)) - 1

    def compute_margins(leaf_ids: pd.Series) -> pd.Series:
        return pd.Series(
            list(flat_values[offsets + np.stack(leaf_ids)].cumsum(axis=1)[:, stages])
        )

    return F.pandas_udf(compute_margins, "array<double>")(
        vector_to_array(F.col(leaf_col)).cast("array<int>")
    )


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to a probability, consistent with MLlib's logistic loss."""
    return 1 / (1 + F.exp(-2 * margin))
