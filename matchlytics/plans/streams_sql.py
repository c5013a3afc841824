"""DuckDB reference SQL for each streaming job's expected output after processing all input."""

from matchlytics.plans.common_sql import SETTLED_TIPS, elo, team_log

STREAM_RESULT_UPSERTS = """
SELECT match_id, update_id, count(DISTINCT update_id) OVER (PARTITION BY match_id) AS n_versions,
       withdrawn, pool_id, match_date, home_team, away_team, home_score, away_score
FROM result_updates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, update_id DESC) = 1"""

STREAM_ELO_RATINGS = f"""
WITH RECURSIVE {elo(order="received_at, match_id")}
SELECT match_id, pool_id, home_elo, away_elo FROM rated"""

STREAM_TEAM_FORM = f"""
WITH {team_log()}
SELECT pool_id, team, n_rows, match_date AS last_match_date, form_pts_last5, avg_goal_diff_last5,
       team_rank
FROM log_last"""

STREAM_LATE_RESULTS = """
SELECT pool_id, date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_received,
       count(*) FILTER (received_at::DATE - match_date > 7) AS n_late,
       min(match_date) FILTER (received_at::DATE - match_date > 7) AS earliest_late_date
FROM raw_matches GROUP BY ALL"""

STREAM_FORECAST_MONITOR = f"""
WITH {SETTLED_TIPS}
SELECT forecaster, date_trunc('month', match_date)::DATE AS month_start, count(*) AS n_tips,
       avg((prediction = result)::INT) AS accuracy, avg(loss) AS log_loss
FROM settled WHERE match_date IS NOT NULL GROUP BY ALL"""
