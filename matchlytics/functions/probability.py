"""Column expressions for ratings and outcome probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.functions.results import as_column
from matchlytics.schemas import PROBABILITIES

# Rating difference that corresponds to 10:1 odds in favour of the higher-rated team.
ELO_SCALE = 400.0

# Log loss clips probabilities to this lower bound to avoid log(0).
MIN_PROBABILITY = 1e-15


def elo_expected(rating: Column | str, opponent_rating: Column | str) -> Column:
    """Return a team's expected Elo score against an opponent, between 0 and 1."""
    return 1 / (
        1 + F.pow(10.0, (as_column(opponent_rating) - as_column(rating)) / ELO_SCALE)
    )


def round_rating(rating: Column | str) -> Column:
    """Round a rating to six decimal places so floating-point error does not affect rankings."""
    return F.rint(as_column(rating) * 1e6) / 1e6 + 0.0


def knockout_prob(p_win: Column | str, p_draw: Column | str) -> Column:
    """Return the probability of advancing, assuming draws go to a 50/50 shoot-out."""
    return as_column(p_win) + as_column(p_draw) / 2


def as_percent(probability: Column | str) -> Column:
    """Convert a probability to a percentage with one decimal place, rounding half to even.

    The inner rounding removes floating-point error, which could otherwise misround exact halves.
    """
    return F.rint(F.rint(as_column(probability) * 1e13) / 1e10) / 10


def percent_text(probability: Column | str) -> Column:
    """Format a probability as a percentage string, such as ``45.0%``."""
    return F.concat(F.abs(as_percent(probability)).cast("string"), F.lit("%"))


def outcome_text(winner: Column | str) -> Column:
    """Format an outcome as ``<team> win``, or ``Draw`` if ``winner`` is null."""
    return F.coalesce(F.concat(as_column(winner), F.lit(" win")), F.lit("Draw"))


def most_likely_outcome() -> Column:
    """Return the argmax label of ``p_away``, ``p_draw`` and ``p_home``; ties use the lowest."""
    prob_cols_sql = ", ".join(PROBABILITIES)
    return F.expr(
        f"int(array_position(array({prob_cols_sql}), greatest({prob_cols_sql}))) - 1"
    )


def probability_of(outcome: Column | str) -> Column:
    """Return the row's predicted probability for the given outcome label."""
    return F.get(F.array(*PROBABILITIES), as_column(outcome))


def row_log_loss(outcome: Column | str) -> Column:
    """Compute the per-row log loss for the observed outcome."""
    return -F.log(F.greatest(probability_of(outcome), F.lit(MIN_PROBABILITY)))


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert one logit per outcome label into ``p_away``, ``p_draw`` and ``p_home``."""
    exp_logits = [F.exp(logit - F.greatest(*logits)) for logit in logits]
    return [
        (exp_logit / sum(exp_logits)).alias(name)
        for exp_logit, name in zip(exp_logits, PROBABILITIES)
    ]
