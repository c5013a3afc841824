"""DuckDB reference queries for validating the Spark bracket plans."""

from matchlytics.plans.common_sql import USABLE, elo, percent, team_log
from matchlytics.plans.features_sql import PAIR_FEATURES
from matchlytics.plans.history_sql import SEASON_STANDINGS

ENTRANTS = """verdicts AS (
  SELECT bracket_id, count(*) AS n_pairs,
         CASE WHEN count(DISTINCT pool_id) > 1 THEN 'mixed_pools'
              WHEN list_sort(list(pair_no)) <> range(count(*)) THEN 'bad_numbering'
              WHEN count(*) & (count(*) - 1) <> 0 THEN 'bad_size'
              WHEN bool_or(team_a IS NULL OR team_b IS NULL) THEN 'missing_team'
              WHEN list_unique(list(team_a) || list(team_b)) < 2 * count(*) THEN 'repeated_team'
              ELSE 'ok' END AS status
  FROM brackets GROUP BY bracket_id),
entrants AS MATERIALIZED (
  SELECT bracket_id, unnest([2 * pair_no::BIGINT, 2 * pair_no::BIGINT + 1])::INT AS slot, pool_id,
         unnest([team_a, team_b]) AS team, round(log2(2 * n_pairs))::INT AS n_rounds
  FROM brackets JOIN verdicts USING (bracket_id) WHERE status = 'ok')"""

PRICED_TIES = f"""{ENTRANTS},
duos AS MATERIALIZED (
  SELECT a.bracket_id, a.slot AS slot_a, b.slot AS slot_b,
         floor(log2(xor(a.slot, b.slot) + 0.5))::INT + 1 AS round_no,
         if(p_win + p_draw / 2 BETWEEN 0 AND 1, p_win + p_draw / 2, 0.5) AS p
  FROM entrants a JOIN entrants b ON a.bracket_id = b.bracket_id AND a.slot < b.slot
  LEFT JOIN (SELECT DISTINCT * FROM tie_odds) o
    ON o.bracket_id = a.bracket_id AND o.slot_a = a.slot AND o.slot_b = b.slot)"""

_SURVIVAL_CTES = """duels AS MATERIALIZED (
  SELECT bracket_id, round_no, unnest([slot_a, slot_b]) AS slot, unnest([slot_b, slot_a]) AS rival,
         unnest([p, 1 - p]) AS p
  FROM duos),
alive(bracket_id, slot, round_no, chance) AS (
  SELECT bracket_id, slot, 0, 1::DOUBLE FROM entrants
  UNION ALL
  SELECT d.bracket_id, d.slot, d.round_no, sum(own.chance * other.chance * d.p)
  FROM duels d
  JOIN alive own ON own.bracket_id = d.bracket_id AND own.slot = d.slot
                AND own.round_no = d.round_no - 1
  JOIN alive other ON other.bracket_id = d.bracket_id AND other.slot = d.rival
  GROUP BY d.bracket_id, d.slot, d.round_no)"""

STAGE_REPORT = f"""{PRICED_TIES}, {_SURVIVAL_CTES},
report AS (
  SELECT bracket_id, slot, team,
         {percent("min(chance) FILTER (round_no = greatest(n_rounds - 3, 0))")} AS reach_qf_pct,
         {percent("min(chance) FILTER (round_no = greatest(n_rounds - 2, 0))")} AS reach_sf_pct,
         {percent("min(chance) FILTER (round_no = n_rounds - 1)")} AS reach_final_pct,
         {percent("min(chance) FILTER (round_no = n_rounds)")} AS win_title_pct
  FROM alive JOIN entrants USING (bracket_id, slot) GROUP BY bracket_id, slot, team)"""

ENTRANT_FORM = f"""{ENTRANTS}, {team_log()},
entrant_form AS (
  SELECT bracket_id, slot, team, match_id IS NOT NULL AS known,
         if(known, l.form_pts_last5, 1.5) AS form_pts_last5,
         if(known, l.avg_goal_diff_last5, 0) AS avg_goal_diff_last5,
         if(known, l.team_rank, 100) AS team_rank
  FROM entrants LEFT JOIN log_last l USING (pool_id, team))"""

VALIDATE_BRACKETS = f"WITH {ENTRANTS} SELECT * FROM verdicts"

# DuckDB measures edit distance in bytes, so first map each name pair to single-byte characters.
UNKNOWN_ENTRANT_SUGGESTIONS = f"""
WITH teams AS (
  SELECT pool_id, team, count(*) AS appearances
  FROM (SELECT pool_id, unnest([home_team, away_team]) AS team FROM ranked_matches WHERE {USABLE})
  GROUP BY ALL),
strangers AS (
  SELECT pool_id, team AS entrant, count(DISTINCT bracket_id) AS n_brackets
  FROM (SELECT bracket_id, pool_id, unnest([team_a, team_b]) AS team FROM brackets)
  ANTI JOIN teams USING (pool_id, team) WHERE team IS NOT NULL GROUP BY ALL),
spelt AS (
  SELECT pool_id, entrant, team, appearances,
         regexp_extract_all(lower(trim(entrant, ' ')), '(?s).') AS x,
         regexp_extract_all(lower(trim(team, ' ')), '(?s).') AS y, list_distinct(x || y) AS letters
  FROM strangers JOIN teams USING (pool_id)),
closest AS (
  SELECT pool_id, entrant, team, appearances, levenshtein(
    coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN x], ''), ''),
    coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN y], ''), ''))::INT AS distance
  FROM spelt WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY pool_id, entrant
                             ORDER BY distance, appearances DESC, team) = 1)
SELECT pool_id, entrant, n_brackets, team AS suggestion, distance
FROM strangers LEFT JOIN closest USING (pool_id, entrant)"""

BRACKET_TIE_FEATURES = f"""
WITH {ENTRANT_FORM}
SELECT h.bracket_id, h.slot AS slot_a, a.slot AS slot_b, h.team AS home_team, a.team AS away_team,
       {PAIR_FEATURES}
FROM entrant_form h JOIN entrant_form a ON h.bracket_id = a.bracket_id AND h.slot < a.slot"""

ADVANCEMENT_ODDS = f"""
WITH RECURSIVE {PRICED_TIES}, {_SURVIVAL_CTES}
SELECT bracket_id, slot, round_no, team, chance AS p_advance
FROM alive JOIN entrants USING (bracket_id, slot) WHERE round_no > 0"""

TITLE_LEADERBOARD = f"""
WITH RECURSIVE {STAGE_REPORT}
SELECT bracket_id, team,
       row_number() OVER (PARTITION BY bracket_id ORDER BY win_title_pct DESC, team)::INT AS place,
       reach_qf_pct, reach_sf_pct, reach_final_pct, win_title_pct
FROM report"""

FAVOURITES_TIES = f"""
{PRICED_TIES},
played(bracket_id, round_no, tie_no, slot_a, slot_b, home_team, away_team, p_home_advances,
       winner, slot) AS (
  SELECT bracket_id, 0, slot, slot, slot, team, team, 1::DOUBLE, team, slot FROM entrants
  UNION ALL
  SELECT h.bracket_id, h.round_no + 1, h.tie_no // 2, h.slot, a.slot, h.winner, a.winner, t.p,
         if(t.p >= 0.5, h.winner, a.winner), if(t.p >= 0.5, h.slot, a.slot)
  FROM played h
  JOIN played a ON a.bracket_id = h.bracket_id AND h.tie_no % 2 = 0 AND a.tie_no = h.tie_no + 1
  JOIN duos t ON t.bracket_id = h.bracket_id AND t.slot_a = h.slot AND t.slot_b = a.slot)"""

FAVOURITES_BRACKET = f"""
WITH RECURSIVE {FAVOURITES_TIES}
SELECT * EXCLUDE (slot_a, slot_b, slot) FROM played WHERE round_no > 0"""

MEETING_ODDS = f"""
WITH RECURSIVE {PRICED_TIES}, {_SURVIVAL_CTES}
SELECT t.bracket_id, slot_a, slot_b, t.round_no, a.chance * b.chance AS p_meet
FROM duos t
JOIN alive a ON a.bracket_id = t.bracket_id AND a.slot = slot_a AND a.round_no = t.round_no - 1
JOIN alive b ON b.bracket_id = t.bracket_id AND b.slot = slot_b AND b.round_no = t.round_no - 1"""

ELO_BRACKET_ODDS = f"""
WITH RECURSIVE {ENTRANTS}, {elo()},
field AS MATERIALIZED (
  SELECT entrants.*, coalesce(rating, 1500) AS rating
  FROM entrants LEFT JOIN (
    SELECT pool_id, team, arg_max(rating, n) AS rating FROM rated_steps GROUP BY ALL
  ) USING (pool_id, team)),
duos AS (
  SELECT a.bracket_id, a.slot AS slot_a, b.slot AS slot_b,
         floor(log2(xor(a.slot, b.slot) + 0.5))::INT + 1 AS round_no,
         1 / (1 + pow(10, (b.rating - a.rating) / 400)) AS p
  FROM field a JOIN field b ON a.bracket_id = b.bracket_id AND a.slot < b.slot),
{_SURVIVAL_CTES}
SELECT bracket_id, slot, team, rating, chance AS p_title
FROM alive JOIN field USING (bracket_id, slot) WHERE round_no = n_rounds"""

LOCK_BRACKETS_FROM_STANDINGS = f"""
WITH stages AS (
  SELECT pool_id, tournament, match_year, list(team ORDER BY place, team) AS teams,
         list_max([size FOR size IN [2, 4, 8, 16] IF size <= count(*)]) AS n
  FROM ({SEASON_STANDINGS}) GROUP BY pool_id, tournament, match_year),
entries AS (
  SELECT *, year(match_date) AS match_year,
         max(match_date) FILTER (home_team <> away_team AND home_score IS NOT NULL
                                 AND away_score IS NOT NULL)
           OVER (PARTITION BY pool_id, tournament, year(match_date)) AS last_counted
  FROM raw_matches),
concluded AS (
  SELECT *, [s FOR s IN [1, 16, 8, 9, 4, 13, 5, 12, 2, 15, 7, 10, 3, 14, 6, 11] IF s <= n] AS seeds,
         unnest(range(n // 2))::INT AS pair_no
  FROM stages
  ANTI JOIN (FROM entries WHERE coalesce(home_score, away_score) IS NULL
                            AND match_date > last_counted) USING (pool_id, tournament, match_year))
SELECT pool_id, tournament, match_year, pair_no,
       teams[seeds[2 * pair_no + 1]] AS team_a, teams[seeds[2 * pair_no + 2]] AS team_b,
       seeds[2 * pair_no + 1] AS seed_a, seeds[2 * pair_no + 2] AS seed_b
FROM concluded"""
