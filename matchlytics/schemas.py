"""Input table schemas and the column groups shared by the operators.

A *pool* is an independent rating population, such as a league or a sport. A *team* is identified
by its exact name within a pool.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()

POOL = ["pool_id"]
TEAM = ["pool_id", "team"]
SIDES = ["home_team", "away_team"]
SCORES = ["home_score", "away_score"]
MATCH_ORDER = ["match_date", "match_id"]

# The outcome model's input features, in order.
FEATURES = [
    "rank_gap",
    "home_form",
    "away_form",
    "home_goal_diff_form",
    "away_goal_diff_form",
]

# Outcome labels, and the probability column of each label.
AWAY_WIN, DRAW, HOME_WIN = OUTCOMES = (0, 1, 2)
PROBABILITIES = ["p_away", "p_draw", "p_home"]


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FIXTURE = {
    "match_id": _LONG,
    "pool_id": _LONG,
    "match_date": _DATE,
    "home_team": _TEXT,
    "away_team": _TEXT,
}
_RESULT = {**_FIXTURE, "home_score": _INT, "away_score": _INT, "tournament": _TEXT}

RESULTS = _table(**_RESULT)
RAW_MATCHES = _table(
    **_RESULT, city=_TEXT, country=_TEXT, neutral=_FLAG, received_at=_TIME
)
RANKED_MATCHES = _table(
    **_FIXTURE,
    home_goals=_INT,
    away_goals=_INT,
    home_rank=_DOUBLE,
    away_rank=_DOUBLE,
    tournament=_TEXT,
)
RESULT_UPDATES = _table(update_id=_LONG, sent_at=_TIME, withdrawn=_FLAG, **_RESULT)
RESULT_FILES = _table(
    file_id=_LONG, pool_id=_LONG, file_name=_TEXT, uploaded_at=_TIME, body=_TEXT
)
MATCH_TIPS = _table(
    tip_id=_LONG,
    match_id=_LONG,
    forecaster=_TEXT,
    issued_at=_TIME,
    p_away=_DOUBLE,
    p_draw=_DOUBLE,
    p_home=_DOUBLE,
)
MATCHUPS = _table(
    request_id=_LONG,
    pool_id=_LONG,
    home_team=_TEXT,
    away_team=_TEXT,
    requested_at=_TIME,
)
BRACKETS = _table(
    bracket_id=_LONG, pool_id=_LONG, pair_no=_INT, team_a=_TEXT, team_b=_TEXT
)
TIE_ODDS = _table(
    bracket_id=_LONG, slot_a=_INT, slot_b=_INT, p_win=_DOUBLE, p_draw=_DOUBLE
)

TABLES = {
    "raw_matches": RAW_MATCHES,
    "ranked_matches": RANKED_MATCHES,
    "result_updates": RESULT_UPDATES,
    "result_files": RESULT_FILES,
    "match_tips": MATCH_TIPS,
    "matchups": MATCHUPS,
    "brackets": BRACKETS,
    "tie_odds": TIE_ODDS,
}
