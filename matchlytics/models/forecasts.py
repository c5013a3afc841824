"""Score matchups and brackets with a fitted outcome model, and explain its predictions."""

import math
from collections import defaultdict
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import knockout_prob
from matchlytics.models.outcome import OutcomeModel, predict_proba
from matchlytics.operators.brackets import tie_features
from matchlytics.operators.features import (
    COLD_START_DEFAULTS,
    assemble_features,
    check_matchups,
    form_with_defaults,
)
from matchlytics.operators.knockout import advancement_report
from matchlytics.scaling.groups import SEGMENT, split_into_segments, repartition_by_keys
from matchlytics.scaling.joins import lookup, salted_lookup
from matchlytics.schemas import FEATURES, POOL, PROBABILITIES, SIDES
from matchlytics.session import max_solver_rows
from matchlytics.sources.scratch import materialize

_PAIRING = [*POOL, *SIDES]
_N_MIXES = 2 ** len(FEATURES)


def predict_matchups(
    model: OutcomeModel, pairs: DataFrame, latest_form: DataFrame
) -> DataFrame:
    """Return each matchup with its ``status`` and, if valid, its rank gap and probabilities.

    Matchups are deduplicated before the lookup, and only valid ones are scored. The predictions
    are joined back with a salted join, which spreads hot keys across tasks.
    """
    request_counts = pairs.groupBy(*_PAIRING).agg(F.count("*").alias("_requests"))
    checked = materialize(check_matchups(request_counts, latest_form))
    scored = predict_proba(
        model.in_bulk(), repartition_by_keys(checked.where("status = 'ok'"), _PAIRING)
    )
    predictions = scored.unionByName(
        checked.where("status <> 'ok'"), allowMissingColumns=True
    )
    prediction_struct = F.struct("status", "rank_gap", *PROBABILITIES).alias("_answer")
    return salted_lookup(
        pairs,
        predictions.select(*_PAIRING, "_requests", prediction_struct),
        _PAIRING,
        uses="_requests",
        scatter=pairs.columns,
        at_most=checked.count(),
    ).select(*pairs.columns, "_answer.*")


def forecast_brackets(
    model: OutcomeModel, entrants: DataFrame, latest_form: DataFrame
) -> DataFrame:
    """Return each entrant with the form used and its percent chance of reaching each late stage."""
    entrants = materialize(form_with_defaults(entrants, latest_form))
    ties = predict_proba(model.in_bulk(), tie_features(entrants))
    return advancement_report(
        entrants, ties.withColumn("p", knockout_prob("p_home", "p_draw"))
    )


def explain_predictions(model: OutcomeModel, features: DataFrame) -> DataFrame:
    """Return five rows per input row, with each ``feature``'s effect on the three probabilities.

    The effects are exact Shapley values against a baseline match with the median of every
    feature. The baseline's ``base_p_home`` plus a row's five ``p_home_effect`` values equals its
    ``p_home``, and likewise for the other outcomes. A missing rank gap has its own effect.
    """
    passthrough_cols = [name for name in features.columns if name not in FEATURES]
    inputs = F.array(*assemble_features(COLD_START_DEFAULTS))
    assembled = materialize(features.select("*", inputs.alias("inputs")))
    effects = _shapley_effects(model, assembled.select("inputs"))
    attributions = F.arrays_zip(
        F.lit(FEATURES).alias("feature"),
        F.array(*FEATURES).alias("feature_value"),
        "effects",
    )
    return (
        lookup(assembled, effects, ["inputs"])
        .select(*passthrough_cols, F.inline(attributions), "totals")
        .select(*passthrough_cols, "feature", "feature_value", "effects.*", "totals.*")
    )


def _shapley_effects(model: OutcomeModel, inputs: DataFrame) -> DataFrame:
    """Compute Shapley values for each distinct input from its 32 feature coalitions.

    Features outside a coalition are masked with baseline values, so similar inputs share most of
    their masked rows. Inputs are therefore sorted into segments whose masked rows fit in one
    task, and those rows are deduplicated within each segment before scoring.
    """
    spark = inputs.sparkSession
    feature_cols = (F.col("inputs")[i].alias(name) for i, name in enumerate(FEATURES))
    unique_inputs = materialize(inputs.select(*feature_cols).distinct())
    segment_size = math.ceil(max_solver_rows(spark) / _N_MIXES)
    min_segments = spark.sparkContext.defaultParallelism
    segments, n_segments = split_into_segments(
        unique_inputs, FEATURES, segment_size, min_segments
    )

    # ``mix`` is the coalition bitmask: feature i keeps its value if bit i is set.
    masked_cols = (
        F.when(F.expr(f"getbit(mix, {i}) = 1"), F.col(name))
        .otherwise(baseline)
        .alias(name)
        for i, (name, baseline) in enumerate(zip(FEATURES, model.typical))
    )
    coalitions = (
        segments.repartitionById(n_segments, SEGMENT)
        .selectExpr("*", f"explode(sequence(0, {_N_MIXES - 1})) AS mix")
        .select(SEGMENT, "mix", *masked_cols)
        .distinct()
        # Sorted rows follow similar paths through the trees, which makes scoring much faster.
        .sortWithinPartitions(SEGMENT, *FEATURES)
    )
    effect_cols = [[f"{p}_effect_{name}" for p in PROBABILITIES] for name in FEATURES]
    total_cols = [name for p in PROBABILITIES for name in (f"base_{p}", p)]
    schema = ", ".join(
        f"{name} double" for name in chain(FEATURES, total_cols, *effect_cols)
    )
    shapley_values = (
        predict_proba(model, coalitions)
        .groupBy(SEGMENT)
        .applyInPandas(_aggregate_coalitions, schema)
    )
    effect_structs = (
        F.struct(
            *(F.col(name).alias(f"{p}_effect") for name, p in zip(cols, PROBABILITIES))
        )
        for cols in effect_cols
    )
    return shapley_values.select(
        F.array(*FEATURES).alias("inputs"),
        F.array(*effect_structs).alias("effects"),
        F.struct(*total_cols).alias("totals"),
    )


def _aggregate_coalitions(scored: pd.DataFrame) -> pd.DataFrame:
    """Return a segment's inputs with their Shapley values. A coalition's score is added for its
    members and subtracted for other features, weighted by its share of feature permutations.
    """
    n = len(FEATURES)
    by_mask = dict(list(scored.groupby("mix")))
    inputs = by_mask[_N_MIXES - 1][[*FEATURES, *PROBABILITIES]]
    new_cols = defaultdict(
        float, {f"base_{p}": by_mask[0][p].item() for p in PROBABILITIES}
    )
    for mask, group in by_mask.items():
        coalition = [name for i, name in enumerate(FEATURES) if mask >> i & 1]
        probs = (
            inputs[coalition].assign(mix=mask).merge(group, "left", ["mix", *coalition])
        )
        for name in FEATURES:
            n_others = len(coalition) - (name in coalition)
            share = (
                math.factorial(n_others)
                * math.factorial(n - 1 - n_others)
                / math.factorial(n)
            )
            weight = share if name in coalition else -share
            for p in PROBABILITIES:
                new_cols[f"{p}_effect_{name}"] += weight * probs[p].to_numpy()
    return inputs.assign(**new_cols)
