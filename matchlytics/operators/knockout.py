"""Reports on progress through knockout brackets.

All reports build on ``with_survival_probabilities``, which documents the entrant and tie
probability inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import as_percent, elo_expected, knockout_prob
from matchlytics.operators.brackets import (
    ENTRANT_KEY,
    TIE_KEY,
    meeting_round,
    possible_ties,
)
from matchlytics.operators.elo import START_RATING
from matchlytics.operators.survival import EVEN_PROBABILITY, with_survival_probabilities
from matchlytics.scaling.joins import lookup
from matchlytics.scaling.windows import with_row_numbers
from matchlytics.schemas import TEAM
from matchlytics.sources.scratch import materialize

# Report columns, and how many rounds are still to be played at that stage.
STAGES = {
    "reach_qf_pct": 3,
    "reach_sf_pct": 2,
    "reach_final_pct": 1,
    "win_title_pct": 0,
}


def bookmaker_probabilities(tie_odds: DataFrame) -> DataFrame:
    """Convert bookmaker odds to tie probabilities, keeping only those in [0, 1]."""
    tie_probs = tie_odds.select(*TIE_KEY, knockout_prob("p_win", "p_draw").alias("p"))
    return tie_probs.filter("p BETWEEN 0 AND 1")


def advancement_odds(entrants: DataFrame, tie_probs: DataFrame) -> DataFrame:
    """Compute ``p_advance``, an entrant's probability of winning each round and all before it."""
    return (
        with_survival_probabilities(entrants, tie_probs)
        .selectExpr("*", "posexplode(survives) AS (round_no, p_advance)")
        .filter("round_no > 0")
        .select(*ENTRANT_KEY, "round_no", "team", "p_advance")
    )


def advancement_report(entrants: DataFrame, tie_probs: DataFrame) -> DataFrame:
    """Add the probabilities of reaching the last 8, 4 and 2 and of winning, as percentages."""
    percentages = {
        name: as_percent(F.expr(f"survives[greatest(n_rounds - {rounds_left}, 0)]"))
        for name, rounds_left in STAGES.items()
    }
    return (
        with_survival_probabilities(entrants, tie_probs)
        .withColumns(percentages)
        .drop("survives")
    )


def title_leaderboard(report: DataFrame) -> DataFrame:
    """Rank each bracket's entrants in ``place``, best title odds first, then by name."""
    ranked = with_row_numbers(
        report, ["bracket_id"], {"place": [F.desc("win_title_pct"), "team"]}
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def meeting_odds(entrants: DataFrame, tie_probs: DataFrame) -> DataFrame:
    """Return every possible tie with its round and the probability ``p_meet`` that it is played."""
    odds = materialize(
        with_survival_probabilities(
            entrants.select(*ENTRANT_KEY, "n_rounds"), tie_probs
        )
    )
    p_meet_expr = "home.survives[round_no - 1] * away.survives[round_no - 1] AS p_meet"
    ties = possible_ties(odds, ["survives"]).select("*", meeting_round())
    return ties.selectExpr(*TIE_KEY, "round_no", p_meet_expr)


def elo_title_odds(entrants: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each entrant's ``rating`` and title probability, using Elo expectations for ties."""
    rated = lookup(entrants, ratings.select(*TEAM, "rating"), TEAM)
    rated = materialize(rated.fillna({"rating": START_RATING}))
    ties = possible_ties(rated, ["rating"])
    odds = with_survival_probabilities(
        rated, ties.withColumn("p", elo_expected("home.rating", "away.rating"))
    )
    return odds.selectExpr(
        *ENTRANT_KEY, "team", "rating", "survives[n_rounds] AS p_title"
    )


def pair_next_round(survivors: DataFrame) -> DataFrame:
    """Pair the adjacent entrants who have reached each ``round_no``, the lower slot at home."""
    tie_no = F.expr("shiftright(slot, round_no) AS tie_no")
    entrant = F.struct("slot", "team")
    return (
        survivors.groupBy("bracket_id", "round_no", tie_no)
        .agg(F.min(entrant).alias("home"), F.max(entrant).alias("away"))
        .selectExpr(
            "bracket_id",
            "round_no",
            "tie_no",
            "home.slot AS slot_a",
            "away.slot AS slot_b",
            "home.team AS home_team",
            "away.team AS away_team",
        )
    )


def surviving_favourites(entrants: DataFrame, tie_probs: DataFrame) -> DataFrame:
    """Return the entrants of each ``round_no`` if favourites win; the lower slot wins even ties."""
    binary_probs = tie_probs.withColumn(
        "p", (F.col("p") >= EVEN_PROBABILITY).cast("double")
    )
    return (
        with_survival_probabilities(entrants, binary_probs, unlisted=1.0)
        .selectExpr("*", "explode(sequence(1, n_rounds)) AS round_no")
        .filter("survives[round_no - 1] = 1")
    )


def favourites_bracket(entrants: DataFrame, tie_probs: DataFrame) -> DataFrame:
    """Return every tie that the ``surviving_favourites`` play, with its probability and winner."""
    survivors = surviving_favourites(entrants, tie_probs)
    ties = (
        pair_next_round(survivors)
        .join(tie_probs.distinct(), TIE_KEY, "left")
        .fillna({"p": EVEN_PROBABILITY})
    )
    return ties.selectExpr(
        "bracket_id",
        "round_no",
        "tie_no",
        "home_team",
        "away_team",
        "p AS p_home_advances",
        f"if(p >= {EVEN_PROBABILITY}, home_team, away_team) AS winner",
    )
