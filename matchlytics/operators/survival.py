"""Exact per-round survival probabilities for bracket entrants.

Ties (knockout matchups) are independent, so no sampling is needed: the probability of winning a
round is that of reaching it times that of beating the winner of the adjacent sub-bracket. Only
listed ties are processed, so cost scales with the input, not quadratically with bracket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.brackets import ENTRANT_KEY, TIE_KEY, meeting_round
from matchlytics.sources.scratch import materialize

EVEN_PROBABILITY = 0.5

# A bracket with up to this many rounds (128 entrants, 8,128 ties) is computed in a single task.
IN_TASK_ROUNDS = 7


def with_survival_probabilities(
    entrants: DataFrame,
    tie_probs: DataFrame,
    unlisted: float = EVEN_PROBABILITY,
    in_task_rounds: int = IN_TASK_ROUNDS,
) -> DataFrame:
    """Add ``survives``, an array whose element ``r`` is the probability of winning rounds 1 to ``r``.

    ``entrants`` comes from ``bracket_entrants`` and should be materialized, as it is read more
    than once. ``tie_probs`` holds the probability ``p`` that the lower slot wins a tie. Duplicate
    rows are ignored, and ``p`` defaults to ``unlisted`` for ties without a row.

    Small brackets need one shuffle in total; those over ``in_task_rounds`` need a join per round.
    """
    ties = tie_probs.filter("0 <= slot_a AND slot_a < slot_b").select(
        *TIE_KEY, "p", meeting_round()
    )
    is_small = F.col("n_rounds") <= in_task_rounds
    small_ties = ties.filter(F.col("slot_b") < 2**in_task_rounds)
    survival = _odds_in_tasks(entrants.filter(is_small), small_ties, unlisted)

    large_entrants = entrants.filter(~is_small)
    if not large_entrants.isEmpty():
        large_ties = materialize(
            ties.join(_sizes(large_entrants), "bracket_id", "semi").distinct()
        )
        survival = survival.unionByName(
            _odds_by_joins(large_entrants, large_ties, unlisted)
        )
    return entrants.join(survival, ENTRANT_KEY)


def _sizes(entrants: DataFrame) -> DataFrame:
    return entrants.filter("slot = 0").select("bracket_id", "n_rounds")


def _odds_in_tasks(entrants: DataFrame, ties: DataFrame, unlisted: float) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compute_batch_survival(batch, unlisted) for batch in batches)

    ties_agg = F.expr(
        "sort_array(collect_set(struct(slot_a, slot_b, round_no, p))) AS ties"
    )
    brackets = _sizes(entrants).join(
        ties.groupBy("bracket_id").agg(ties_agg), "bracket_id", "left"
    )
    return brackets.mapInArrow(
        process_batches, "bracket_id long, slot int, survives array<double>"
    )


def _compute_batch_survival(
    brackets: pa.RecordBatch, unlisted: float
) -> pa.RecordBatch:
    """Compute survival probabilities for a batch, vectorized over all its brackets' slots."""
    n_rounds = brackets["n_rounds"].to_numpy()
    sizes = 2**n_rounds
    offsets = sizes.cumsum() - sizes
    bracket_idx = np.repeat(np.arange(len(sizes)), sizes)
    slot = np.arange(len(bracket_idx)) - offsets[bracket_idx]

    tie_bracket_idx = pc.list_parent_indices(brackets["ties"]).to_numpy()
    slot_a, slot_b, tie_round, p = (
        c.to_numpy() for c in brackets["ties"].flatten().flatten()
    )
    sides = offsets[tie_bracket_idx] + np.stack([slot_a, slot_b])
    p_win = np.stack([p, 1 - p])

    survival = [np.ones(len(slot))]
    for round_idx in range(n_rounds.max()):
        in_round = (tie_round == round_idx + 1) & (slot_b < sizes[tie_bracket_idx])
        slot_idx, p_meet = (
            sides[:, in_round].ravel(),
            survival[-1][sides[::-1, in_round].ravel()],
        )
        n_listed, p_meet_listed, p_win_listed = (
            np.bincount(slot_idx, weights, len(slot))
            for weights in (None, p_meet, p_meet * p_win[:, in_round].ravel())
        )
        p_meet_unlisted = (n_listed < 2**round_idx) * np.maximum(1 - p_meet_listed, 0)
        p_win_unlisted = p_meet_unlisted * np.where(
            slot >> round_idx & 1, 1 - unlisted, unlisted
        )
        survival.append(survival[-1] * np.minimum(p_win_listed + p_win_unlisted, 1))

    lengths = n_rounds[bracket_idx] + 1
    values = np.transpose(survival)[np.arange(len(survival)) < lengths[:, None]]
    return pa.record_batch(
        {
            "bracket_id": brackets["bracket_id"].take(bracket_idx),
            "slot": slot.astype(np.int32),
            "survives": pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()), values
            ),
        }
    )


def _odds_by_joins(entrants: DataFrame, ties: DataFrame, unlisted: float) -> DataFrame:
    directed_ties = ties.selectExpr(
        "bracket_id",
        "round_no",
        "stack(2, slot_a, slot_b, p, slot_b, slot_a, 1 - p) AS (slot, rival, p)",
    )
    survival = entrants.selectExpr(*ENTRANT_KEY, "n_rounds", "array(1D) AS survives")
    for round_idx in range(entrants.agg(F.max("n_rounds")).first()[0]):
        p_reach = F.element_at("survives", -1)
        rivals = survival.select(
            "bracket_id", F.col("slot").alias("rival"), p_reach.alias("meets")
        )
        listed_totals = (
            directed_ties.filter(F.col("round_no") == round_idx + 1)
            .join(rivals, ["bracket_id", "rival"])
            .groupBy(*ENTRANT_KEY)
            .agg(F.count("*"), F.sum("meets"), F.expr("sum(meets * p)"))
            .toDF(*ENTRANT_KEY, "n_listed", "meets_listed", "beats_listed")
        )
        p_meet_unlisted = F.expr(
            f"if(n_listed < {2**round_idx}, greatest(1 - meets_listed, 0), 0)"
        )
        p_default = F.when(
            F.getbit("slot", F.lit(round_idx)) == 1, 1 - unlisted
        ).otherwise(unlisted)
        p_win = F.least(F.col("beats_listed") + p_meet_unlisted * p_default, F.lit(1.0))
        survives = F.array_append("survives", p_reach * p_win).alias("survives")
        survival = survival.join(listed_totals, ENTRANT_KEY, "left").fillna(0)
        survival = materialize(survival.select(*ENTRANT_KEY, "n_rounds", survives))
    return survival.selectExpr(
        *ENTRANT_KEY, "slice(survives, 1, n_rounds + 1) AS survives"
    )
