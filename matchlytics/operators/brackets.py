"""Knockout brackets: validate user-supplied pairings and list entrants and possible ties.

Entrants occupy zero-indexed slots. Each round pairs adjacent remaining entrants, and the lower
slot is treated as the home side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.results import rank_gap
from matchlytics.operators.features import side_column_names
from matchlytics.scaling.groups import repartition_by_keys
from matchlytics.scaling.joins import lookup
from matchlytics.schemas import FEATURES, SIDES

ENTRANT_KEY = ["bracket_id", "slot"]
TIE_KEY = ["bracket_id", "slot_a", "slot_b"]

# The self-join is keyed on tiles of 2**6 slots to spread a very large bracket over many tasks.
_TILE_BITS = 6


def validate_brackets(brackets: DataFrame) -> DataFrame:
    """Return each bracket's ``n_pairs`` and ``status``: the first failed check, or ``ok``."""
    stats = (
        brackets.selectExpr("*", "explode(array(team_a, team_b)) AS team")
        .groupBy("bracket_id")
        .agg(
            F.expr("count(*) div 2 AS n_pairs"),
            F.expr("min(pool_id) <> max(pool_id) AS mixed"),
            F.min("pair_no").alias("lowest"),
            F.max("pair_no").alias("highest"),
            F.count_distinct("pair_no").alias("numbers"),
            F.count("team").alias("named"),
            F.count_distinct("team").alias("teams"),
        )
    )
    status_sql = """
        CASE WHEN mixed THEN 'mixed_pools'
             WHEN lowest <> 0 OR highest <> n_pairs - 1 OR numbers <> n_pairs THEN 'bad_numbering'
             WHEN bit_count(n_pairs) <> 1 THEN 'bad_size'
             WHEN named < 2 * n_pairs THEN 'missing_team'
             WHEN teams < 2 * n_pairs THEN 'repeated_team'
             ELSE 'ok' END AS status"""
    return stats.selectExpr("bracket_id", "n_pairs", status_sql)


def bracket_entrants(
    brackets: DataFrame, statuses: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``slot`` of every valid bracket, with the bracket's ``n_rounds``."""
    statuses = validate_brackets(brackets) if statuses is None else statuses
    valid_brackets = statuses.filter(F.col("status") == "ok").select(
        "bracket_id", _bit_length(F.col("n_pairs")).alias("n_rounds")
    )
    return (
        lookup(brackets, valid_brackets, ["bracket_id"], "inner")
        .select("*", F.posexplode(F.array("team_a", "team_b")).alias("side", "team"))
        .withColumn("slot", 2 * F.col("pair_no") + F.col("side"))
        .select(*ENTRANT_KEY, "pool_id", "team", "n_rounds")
    )


def meeting_round() -> Column:
    """Return the only round (1-based) in which ``slot_a`` and ``slot_b`` can meet."""
    return _bit_length(F.col("slot_a").bitwiseXOR(F.col("slot_b"))).alias("round_no")


def possible_ties(entrants: DataFrame, entrant_cols: Sequence[str]) -> DataFrame:
    """List each bracket's possible ties, with ``entrant_cols`` in ``home`` and ``away`` structs."""
    slot_tile = f"shiftright(slot, {_TILE_BITS})"
    last_tile = f"shiftright(shiftleft(1, n_rounds) - 1, {_TILE_BITS})"
    entrant_struct = f"struct({', '.join(entrant_cols)})"
    home = entrants.selectExpr(
        "bracket_id",
        f"explode(sequence({slot_tile}, {last_tile})) AS tile",
        "slot AS slot_a",
        f"{entrant_struct} AS home",
    )
    away = entrants.selectExpr(
        "bracket_id",
        f"{slot_tile} AS tile",
        "slot AS slot_b",
        f"{entrant_struct} AS away",
    )
    join_keys = ["bracket_id", "tile"]
    ties = (
        repartition_by_keys(home, join_keys)
        .join(away, join_keys)
        .filter("slot_a < slot_b")
    )
    return ties.select(*TIE_KEY, "home", "away")


def tie_features(entrants: DataFrame) -> DataFrame:
    """Build model features for every possible tie from the entrants' form and rank columns."""
    side_cols = [
        F.col(side)[name].alias(renamed)
        for side in ("home", "away")
        for name, renamed in side_column_names(side).items()
    ]
    return (
        possible_ties(entrants, list(side_column_names("home")))
        .select(*TIE_KEY, *side_cols)
        .withColumn("rank_gap", rank_gap("home_rank", "away_rank"))
        .select(*TIE_KEY, *SIDES, *FEATURES)
    )


def _bit_length(number: Column) -> Column:
    return F.length(F.bin(number))
