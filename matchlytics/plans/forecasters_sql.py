"""DuckDB reference queries for validating the Spark forecaster plans."""

from matchlytics.plans.common_sql import SCORED, SETTLED_TIPS, WELL_FORMED, elo, percent

OUTCOME_BREAKDOWN = f"""
SELECT *, printf('%.1f%%', abs({percent("probability")})) AS percent_text
FROM (SELECT tip_id, unnest([1, 2, 3]) AS outcome_no, match_id,
             unnest([home_team || ' win', 'Draw', away_team || ' win']) AS outcome,
             unnest([p_home, p_draw, p_away]) AS probability
      FROM (SELECT DISTINCT * FROM match_tips WHERE {WELL_FORMED})
      JOIN raw_matches USING (match_id) WHERE home_team <> away_team)"""

FORECASTER_SCORES = f"""
WITH {SETTLED_TIPS}
SELECT forecaster, count(*) AS n_tips, avg((prediction = result)::INT) AS accuracy,
       avg(loss) AS log_loss
FROM settled GROUP BY forecaster"""


def class_report(group_expr: str) -> str:
    """Build the classification report query for settled tips, grouped by ``group_expr``."""
    return f"""
WITH {SETTLED_TIPS},
rates AS (
  SELECT {group_expr} AS forecaster, c::VARCHAR AS label,
         coalesce(avg((result = c)::INT) FILTER (prediction = c), 0) AS p,
         coalesce(avg((prediction = c)::INT) FILTER (result = c), 0) AS r,
         count(*) FILTER (result = c) AS n
  FROM (SELECT *, unnest([0, 1, 2]) AS c FROM settled) GROUP BY ALL),
classes AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT forecaster, label, p AS precision_score, r AS recall_score, f AS f1_score, n AS support
FROM classes
UNION ALL
SELECT forecaster, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT
FROM classes GROUP BY forecaster"""


FORECASTER_CLASS_REPORT = class_report("forecaster")

FORECAST_CALIBRATION = f"""
WITH {SETTLED_TIPS}
SELECT forecaster, outcome, least(floor(10 * p), 9)::INT AS band, count(*) AS n_claims,
       avg(p) AS mean_probability, avg((outcome = result)::INT) AS observed_rate
FROM (SELECT *, unnest([0, 1, 2]) AS outcome, unnest([p_away, p_draw, p_home]) AS p FROM settled)
GROUP BY ALL"""

FORECASTERS_VERSUS_ELO = f"""
WITH RECURSIVE {elo()},
final_tips AS (
  SELECT * FROM match_tips WHERE {WELL_FORMED}
  QUALIFY row_number() OVER (PARTITION BY forecaster, match_id
                             ORDER BY issued_at DESC, tip_id DESC) = 1)
SELECT forecaster, count(*) AS n_matches, avg((s - p_home - p_draw / 2) ** 2) AS tip_error,
       avg((s - e) ** 2) AS elo_error
FROM final_tips JOIN rated USING (match_id) WHERE {SCORED} GROUP BY forecaster"""
