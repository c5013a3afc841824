"""DuckDB reference SQL for validating the Spark rating queries."""

from matchlytics.plans.common_sql import (
    MERGED_RESULTS,
    PREPARED_MATCHES,
    SCORED,
    USABLE,
    elo,
)

ELO_RATINGS = f"""
WITH RECURSIVE {elo()}
SELECT match_id, pool_id, home_elo, away_elo, e AS home_expected FROM rated"""

PREPARE_MATCHES = f"WITH RECURSIVE {PREPARED_MATCHES} SELECT * FROM prepared"

ELO_LEADERBOARD = f"""
WITH RECURSIVE {elo()}
SELECT *, rank() OVER (PARTITION BY pool_id ORDER BY round(rating, 6) DESC) AS place
FROM (SELECT pool_id, team, count(*) AS n_matches, arg_max(rating, n) AS rating,
             max(rating) AS peak_rating
      FROM rated_steps GROUP BY ALL)"""

YEAR_END_TEAM_RANKS = f"""
WITH RECURSIVE {elo()},
placed AS (
  SELECT *, rank() OVER (PARTITION BY pool_id, match_year ORDER BY round(rating, 6) DESC) AS place
  FROM (SELECT pool_id, team, year(match_date)::INT AS match_year, arg_max(rating, n) AS rating
        FROM rated_steps GROUP BY ALL))
SELECT p.*, q.place AS previous_place
FROM placed p LEFT JOIN placed q
  ON q.pool_id = p.pool_id AND q.team = p.team AND q.match_year = p.match_year - 1"""

_INTERVALS = f"""{elo()},
intervals AS (
  SELECT pool_id, team, match_date AS valid_from,
         lead(match_date) OVER (PARTITION BY pool_id, team ORDER BY match_date) AS valid_to,
         arg_max(rating, n) AS rating
  FROM rated_steps GROUP BY pool_id, team, match_date)"""

RATING_HISTORY_INTERVALS = f"WITH RECURSIVE {_INTERVALS} SELECT * FROM intervals"


def _morning_ratings(matchups_sql: str) -> str:
    return f"""{_INTERVALS},
mornings AS (
  SELECT p.*, coalesce(h.rating, 1500) AS home_elo, coalesce(a.rating, 1500) AS away_elo
  FROM ({matchups_sql}) p
  ASOF LEFT JOIN intervals h
    ON h.pool_id = p.pool_id AND h.team = p.home_team AND p.match_date > h.valid_from
  ASOF LEFT JOIN intervals a
    ON a.pool_id = p.pool_id AND a.team = p.away_team AND p.match_date > a.valid_from)"""


POINT_IN_TIME_RANKS = f"""
WITH RECURSIVE {_morning_ratings("SELECT * FROM rated_input")}
SELECT match_id, 1 + count(*) FILTER (round(rating, 6) > round(home_elo, 6)) AS home_rank,
       1 + count(*) FILTER (round(rating, 6) > round(away_elo, 6)) AS away_rank,
       count(rating) AS n_rated
FROM mornings m LEFT JOIN intervals i
  ON i.pool_id = m.pool_id AND valid_from < match_date
 AND match_date <= coalesce(valid_to, 'infinity')
GROUP BY match_id"""

_REQUESTS = """
SELECT DISTINCT *, requested_at::DATE AS match_date FROM matchups WHERE home_team <> away_team"""

MATCHUP_RATINGS_AS_OF = f"""
WITH RECURSIVE {_morning_ratings(_REQUESTS)}
SELECT request_id, home_elo, away_elo,
       1 / (1 + pow(10, (away_elo - home_elo) / 400)) AS home_expected
FROM mornings"""

BIGGEST_UPSETS = f"""
WITH RECURSIVE {elo()},
wins AS (
  SELECT pool_id, match_id, if(s = 1, home_team, away_team) AS winner,
         if(s = 1, away_team, home_team) AS loser,
         round(if(s = 1, away_elo - home_elo, home_elo - away_elo), 6) AS deficit
  FROM rated WHERE home_score <> away_score)
SELECT pool_id,
       row_number() OVER (PARTITION BY pool_id ORDER BY deficit DESC, match_id)::INT AS place,
       match_id, winner, loser, deficit
FROM wins WHERE deficit > 0 QUALIFY place <= 10"""

SCHEDULE_STRENGTH = f"""
WITH RECURSIVE {elo()}
SELECT pool_id, team, year(match_date)::INT AS match_year, count(*) AS n_matches,
       avg(if(team = home_team, away_elo, home_elo)) AS mean_opponent_elo,
       sum(if(team = home_team, e, 1 - e)) AS expected_score,
       sum(if(team = home_team, s, 1 - s)) AS actual_score
FROM rated_steps WHERE home_team <> away_team AND {SCORED} GROUP BY ALL"""

ELO_K_SWEEP = f"""
WITH RECURSIVE {elo(steps="[10, 20, 30, 40, 60]")}
SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY round(mean_squared_error, 9), k) = 1
            AS is_best
FROM (SELECT pool_id, k, count(*) AS n_scored, avg((s - e) ** 2) AS mean_squared_error
      FROM rated WHERE {SCORED} GROUP BY ALL)"""

RERATE_AFTER_UPDATES = f"""
WITH RECURSIVE {MERGED_RESULTS}, {elo()}, {elo("rerated", "merged")}
SELECT pool_id, team, rating_before, rating_after
FROM (SELECT pool_id, team, arg_max(rating, n) AS rating_before FROM rated_steps GROUP BY ALL)
FULL JOIN (SELECT pool_id, team, arg_max(rating, n) AS rating_after FROM rerated_steps GROUP BY ALL)
  USING (pool_id, team)"""

RESUME_ELO_FROM_SNAPSHOT = f"""
WITH RECURSIVE {elo(order="year(received_at) >= 2024, match_date, match_id")}
SELECT pool_id, team, arg_max(rating, n) FILTER (year(received_at) < 2024) AS saved_rating,
       arg_max(rating, n) AS rating, count(*) FILTER (year(received_at) >= 2024) AS n_new
FROM rated_steps GROUP BY ALL"""

RATING_ISLANDS = f"""
WITH RECURSIVE games AS (SELECT * FROM raw_matches WHERE {USABLE}),
links AS (
  SELECT DISTINCT pool_id, unnest([home_team, away_team]) AS team,
         unnest([away_team, home_team]) AS other
  FROM games),
reach(pool_id, team, other) AS (
  SELECT pool_id, team, team FROM links
  UNION
  SELECT r.pool_id, r.team, l.other
  FROM reach r JOIN links l ON l.pool_id = r.pool_id AND l.team = r.other),
teams AS (SELECT pool_id, team, min(other) AS island, count(*) AS n_teams FROM reach GROUP BY ALL),
sizes AS (
  SELECT t.pool_id, island, count(*) AS n_matches
  FROM games g JOIN teams t ON t.pool_id = g.pool_id AND t.team = g.home_team GROUP BY ALL)
SELECT teams.*, n_matches FROM teams JOIN sizes USING (pool_id, island)"""
