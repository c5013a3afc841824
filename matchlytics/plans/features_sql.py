"""DuckDB reference queries for validating the Spark form and feature plans."""

from matchlytics.plans.common_sql import (
    MERGED_RESULTS,
    PREPARED_MATCHES,
    USABLE,
    team_log,
)

_FILLED_FORM = """coalesce(h.form_pts_last5, 1) AS home_form,
       coalesce(a.form_pts_last5, 1) AS away_form,
       coalesce(h.avg_goal_diff_last5, 0) AS home_goal_diff_form,
       coalesce(a.avg_goal_diff_last5, 0) AS away_goal_diff_form,
       CASE WHEN home_goals > away_goals THEN 2 WHEN home_goals = away_goals THEN 1 ELSE 0 END
         AS result"""

# The five model features. Expects table aliases ``h`` (home) and ``a`` (away).
PAIR_FEATURES = """a.team_rank - h.team_rank AS rank_gap,
       h.form_pts_last5 AS home_form, a.form_pts_last5 AS away_form,
       h.avg_goal_diff_last5 AS home_goal_diff_form, a.avg_goal_diff_last5 AS away_goal_diff_form"""

BUILD_TEAM_FEATURES = f"WITH {team_log()} SELECT * FROM log"

BUILD_TRAINING_SET = f"""
WITH {team_log()}
SELECT m.match_id, m.pool_id, m.match_date, away_rank - home_rank AS rank_gap, {_FILLED_FORM}
FROM ranked_matches m
JOIN log h ON h.is_home = 1 AND h.pool_id = m.pool_id AND h.match_date = m.match_date
          AND h.team = m.home_team
JOIN log a ON a.is_home = 0 AND a.pool_id = m.pool_id AND a.match_date = m.match_date
          AND a.team = m.away_team"""

TRAINING_SET_BY_MATCH = f"""
WITH {team_log()}
SELECT m.match_id, away_rank - home_rank AS rank_gap, {_FILLED_FORM}
FROM ranked_matches m
JOIN log h ON h.is_home = 1 AND h.match_id = m.match_id
JOIN log a ON a.is_home = 0 AND a.match_id = m.match_id"""

FEATURE_PROFILE_BY_YEAR = f"""
WITH {team_log()},
wide AS (
  SELECT year(h.match_date)::INT AS match_year, {PAIR_FEATURES}
  FROM log h JOIN log a ON h.match_id = a.match_id AND h.is_home = 1 AND a.is_home = 0)
SELECT feature, match_year, count(*) AS n_matches, count(*) - count(x) AS n_missing,
       round(avg(x), 9) AS mean_value, stddev_pop(x) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM wide UNPIVOT INCLUDE NULLS (
  x FOR feature IN (rank_gap, home_form, away_form, home_goal_diff_form, away_goal_diff_form))
GROUP BY ALL"""

LATEST_FORM = f"""
WITH {team_log()}
SELECT pool_id, team, match_date AS last_match_date, form_pts_last5, avg_goal_diff_last5, team_rank
FROM log_last"""

CURRENT_TEAM_FORM = f"""
WITH RECURSIVE {PREPARED_MATCHES}, {team_log(source="prepared")}
SELECT pool_id, team, form_pts_last5, avg_goal_diff_last5, team_rank FROM log_last"""

FORM_HORIZONS = f"""
WITH {team_log()}
SELECT match_id, is_home, team,
       avg(points) OVER (timeline ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS form_last3,
       avg(points) OVER (timeline ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS form_last10,
       count(*) OVER past_year AS n_365, avg(points) OVER past_year AS form_365,
       (match_date - lag(match_date) OVER timeline)::INT AS rest_days
FROM log_sides
WINDOW timeline AS (PARTITION BY pool_id, team ORDER BY match_date, is_home DESC, match_id),
       past_year AS (PARTITION BY pool_id, team ORDER BY match_date - DATE '1970-01-01'
                     RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)"""


def _with_null_ranks(source: str) -> str:
    return f"""(SELECT *, home_score AS home_goals, away_score AS away_goals,
                       NULL AS home_rank, NULL AS away_rank FROM {source})"""


FORM_CHANGES_AFTER_UPDATES = f"""
WITH {MERGED_RESULTS}, {team_log("earlier", _with_null_ranks("raw_matches"))},
{team_log("later", _with_null_ranks("merged"))},
was AS (SELECT match_id, is_home, pool_id, team, form_pts_last5, avg_goal_diff_last5 FROM earlier),
now AS (SELECT match_id, is_home, pool_id, team, form_pts_last5, avg_goal_diff_last5 FROM later)
SELECT match_id, is_home, if(was.team IS NULL, 'added', 'changed') AS change_kind,
       d.* EXCLUDE (match_id, is_home)
FROM (FROM now EXCEPT FROM was) d LEFT JOIN was USING (match_id, is_home)
UNION ALL
SELECT match_id, is_home, 'removed', * EXCLUDE (match_id, is_home)
FROM was ANTI JOIN now USING (match_id, is_home)"""

TEAM_LIST = f"""
SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY team) AS list_no
FROM (SELECT DISTINCT pool_id, unnest([home_team, away_team]) AS team
      FROM ranked_matches WHERE {USABLE})"""

MATCHUP_FEATURES = f"""
WITH {team_log()}
SELECT request_id, {PAIR_FEATURES}
FROM (SELECT DISTINCT * FROM matchups WHERE home_team <> away_team) r
JOIN log_last h ON h.pool_id = r.pool_id AND h.team = r.home_team
JOIN log_last a ON a.pool_id = r.pool_id AND a.team = r.away_team"""

FREQUENT_MATCHUPS = """
SELECT pool_id, home_team, away_team, count(*) AS n_requests
FROM matchups WHERE home_team <> away_team GROUP BY pool_id, home_team, away_team
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()"""
