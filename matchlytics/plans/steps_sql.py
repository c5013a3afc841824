"""DuckDB reference SQL for validating the single-step Spark queries."""

from matchlytics.plans.brackets_sql import ENTRANTS, FAVOURITES_TIES, STAGE_REPORT
from matchlytics.plans.common_sql import (
    CONTESTED,
    PREPARED_MATCHES,
    SETTLED_TIPS,
    USABLE,
    WELL_FORMED,
    elo,
    percent,
    team_log,
)
from matchlytics.plans.features_sql import PAIR_FEATURES, TRAINING_SET_BY_MATCH
from matchlytics.plans.forecasters_sql import class_report

SCAN_TABLE = WRITE_CSV = "SELECT * FROM ranked_matches"

REPLACE_TABLE = f"SELECT * FROM ranked_matches WHERE {USABLE}"

SINCE_YEAR = "SELECT * FROM raw_matches WHERE year(match_date) >= 2002"

CHRONOLOGICAL = (
    f"SELECT * FROM raw_matches WHERE {USABLE} ORDER BY match_date, match_id"
)

MATCH_YEAR = "SELECT match_id, year(match_date)::INT AS match_year FROM raw_matches"

OUTCOME_LABEL = """
SELECT match_id, coalesce(1 + sign(home_score::BIGINT - away_score), 0)::INT AS result
FROM raw_matches"""

ACTUAL_SCORE = f"SELECT match_id, result / 2 AS actual_score FROM ({OUTCOME_LABEL})"

ELO_EXPECTED = f"""
WITH RECURSIVE {elo()}
SELECT match_id, unnest([1, 0]) AS is_home, unnest([e, 1 - e]) AS expected FROM rated"""

YEARLY_RANK = f"""
WITH RECURSIVE {PREPARED_MATCHES}
SELECT raw_matches.*, home_elo, away_elo, home_rank, away_rank
FROM raw_matches JOIN rated USING (match_id) JOIN ranked USING (match_id)"""

CONFORM_MATCHES = f"WITH RECURSIVE {PREPARED_MATCHES} SELECT * FROM ranked"

RANK_GAP = "SELECT match_id, away_rank - home_rank AS rank_gap FROM ranked_matches"

TEAM_PERSPECTIVES = f"""
WITH {team_log()}
SELECT match_id, pool_id, match_date, tournament, is_home, team, opponent, goals_for, goals_against,
       team_rank, opponent_rank
FROM log_sides"""

MATCH_POINTS = f"WITH {team_log()} SELECT match_id, is_home, points FROM log_sides"

GOAL_DIFF = f"WITH {team_log()} SELECT match_id, is_home, goal_diff FROM log_sides"

TEAM_MATCH_LOG = f"WITH {team_log()} SELECT * FROM log"

TEAM_TIMELINE = f"""
WITH {team_log()}
SELECT match_id, pool_id, match_date, tournament, is_home, team, opponent, goals_for, goals_against,
       team_rank, opponent_rank, points, goal_diff
FROM log_sides ORDER BY pool_id, team, match_date, is_home DESC, match_id"""

ROLLING_FORM = f"WITH {team_log()} SELECT match_id, is_home, form_pts_last5 FROM log"

ROLLING_GOAL_DIFF = (
    f"WITH {team_log()} SELECT match_id, is_home, avg_goal_diff_last5 FROM log"
)

SIDE_FEATURES = f"""
WITH {team_log()}
SELECT match_id, match_date, pool_id, team AS home_team, form_pts_last5 AS home_form,
       avg_goal_diff_last5 AS home_goal_diff_form
FROM log WHERE is_home = 1"""

ATTACH_FORM = f"""
WITH {team_log()}
SELECT m.*, h.form_pts_last5 AS home_form, h.avg_goal_diff_last5 AS home_goal_diff_form,
       a.form_pts_last5 AS away_form, a.avg_goal_diff_last5 AS away_goal_diff_form
FROM ranked_matches m
JOIN log h ON h.is_home = 1 AND h.pool_id = m.pool_id AND h.match_date = m.match_date
          AND h.team = m.home_team
JOIN log a ON a.is_home = 0 AND a.pool_id = m.pool_id AND a.match_date = m.match_date
          AND a.team = m.away_team"""

TRAINING_SET = f"""
SELECT match_id, pool_id, match_date, t.* EXCLUDE (match_id)
FROM ({TRAINING_SET_BY_MATCH}) t JOIN ranked_matches USING (match_id)"""

FILL_COLD_START = f"SELECT * EXCLUDE (rank_gap, result) FROM ({TRAINING_SET_BY_MATCH})"

ASSEMBLE_FEATURES = f"""
SELECT * EXCLUDE (result) REPLACE (coalesce(rank_gap, 0) AS rank_gap)
FROM ({TRAINING_SET_BY_MATCH})"""

PREDICT_OUTCOME = f"""
SELECT DISTINCT tip_id,
       CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 0 WHEN p_draw >= p_home THEN 1
            ELSE 2 END AS prediction
FROM match_tips WHERE {WELL_FORMED}"""

ACCURACY = f"WITH {SETTLED_TIPS} SELECT avg((prediction = result)::INT) AS accuracy FROM settled"

LOG_LOSS = f"WITH {SETTLED_TIPS} SELECT avg(loss) AS log_loss FROM settled"

CLASSIFICATION_REPORT = f"SELECT * EXCLUDE (forecaster) FROM ({class_report('0')})"

OUTCOME_TEXT = f"""
WITH {CONTESTED}
SELECT match_id, CASE WHEN home_score > away_score THEN home_team || ' win'
                      WHEN home_score < away_score THEN away_team || ' win'
                      ELSE 'Draw' END AS outcome
FROM contested"""

VALID_MATCHUPS = """
SELECT DISTINCT * EXCLUDE (requested_at) FROM matchups WHERE home_team <> away_team"""

MATCHUP_FEATURES_WITH_DEFAULTS = f"""
WITH {team_log()},
asked AS (
  SELECT request_id, side, if(match_id IS NULL, 1.5, l.form_pts_last5) AS form_pts_last5,
         if(match_id IS NULL, 0, l.avg_goal_diff_last5) AS avg_goal_diff_last5,
         if(match_id IS NULL, 100, l.team_rank) AS team_rank
  FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest(['home', 'away']) AS side
        FROM ({VALID_MATCHUPS}))
  LEFT JOIN log_last l USING (pool_id, team))
SELECT request_id, {PAIR_FEATURES}
FROM asked h JOIN asked a USING (request_id) WHERE h.side = 'home' AND a.side = 'away'"""

BRACKET_ENTRANTS = f"WITH {ENTRANTS} SELECT * FROM entrants"

PAIR_NEXT_ROUND = f"""
WITH RECURSIVE {FAVOURITES_TIES}
SELECT * EXCLUDE (p_home_advances, winner, slot) FROM played WHERE round_no > 0"""

KNOCKOUT_PROB = """
SELECT DISTINCT bracket_id, slot_a, slot_b, p_win + p_draw / 2 AS p
FROM tie_odds WHERE p BETWEEN 0 AND 1"""

AS_PERCENT = (
    f"SELECT bracket_id, slot_a, slot_b, {percent('p')} AS pct FROM ({KNOCKOUT_PROB})"
)

ADVANCEMENT_REPORT = f"WITH RECURSIVE {STAGE_REPORT} SELECT * FROM report"
