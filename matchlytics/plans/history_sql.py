"""DuckDB reference queries for validating the Spark history plans."""

from matchlytics.plans.common_sql import (
    CONTESTED,
    MERGED_RESULTS,
    USABLE,
    prepared,
    team_log,
)

_UPLOADED_CELLS = r"""files AS (
  SELECT file_id, pool_id,
         regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
  FROM result_files),
lines AS (
  SELECT file_id, pool_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
  FROM files),
records AS MATERIALIZED (
  SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END AS fields
  FROM lines),
cells AS (
  SELECT r.*, h.fields AS header,
         list_transform(
           ['date', 'home_team', 'away_team', 'home_score', 'away_score', 'tournament'],
           lambda name: list_position(h.fields, name)) AS places,
         list_transform(places, lambda i: nullif(nullif(r.fields[i], ''), 'NA')) AS v
  FROM records r JOIN records h ON h.file_id = r.file_id AND h.line_no = 1
  WHERE r.line_no > 1 AND r.line <> '')"""

INGEST_RESULT_FILES = rf"""
WITH {_UPLOADED_CELLS},
typed AS (
  SELECT *,
    if(regexp_full_match(v[1], '\d\d\d\d-\d\d-\d\d') AND v[1] >= '0001',
       try_cast(v[1] AS DATE), NULL) AS played_on,
    if(regexp_full_match(v[4], '-?\d+(\.0)?'), try_cast(v[4] AS INT), NULL) AS home_goals,
    if(regexp_full_match(v[5], '-?\d+(\.0)?'), try_cast(v[5] AS INT), NULL) AS away_goals,
    CASE WHEN list_count(places) < 6 THEN 'missing_column'
         WHEN fields IS NULL OR len(fields) <> len(header) THEN 'malformed'
         WHEN played_on IS NULL THEN 'bad_date'
         WHEN v[2] IS NULL OR v[3] IS NULL THEN 'missing_team'
         WHEN (v[4] IS NULL) <> (home_goals IS NULL) OR (v[5] IS NULL) <> (away_goals IS NULL)
           THEN 'bad_score'
         ELSE 'ok' END AS status,
    status = 'ok' AS ok
  FROM cells)
SELECT file_id, line_no, pool_id, status, if(ok, played_on, NULL) AS match_date,
       if(ok, v[2], NULL) AS home_team, if(ok, v[3], NULL) AS away_team,
       if(ok, home_goals, NULL) AS home_score, if(ok, away_goals, NULL) AS away_score,
       if(ok, v[6], NULL) AS tournament
FROM typed"""

# Tokenize each file with one regex: match a record with the header's field count, else one line.
RECONCILE_RESULT_FILES = r"""
WITH bodies AS (
  SELECT file_id, regexp_replace(coalesce(body, ''), '^\x{FEFF}', '') AS whole,
         regexp_extract(whole, '^[^\n]*\n?') AS top, regexp_replace(top, '\r?\n', '') AS header,
         '(?:"(?:[^"]|"")*"|[^",\n]*)' AS field
  FROM result_files),
files AS (
  SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(header || ',', '(' || field || '),', 1)] AS names,
         regexp_full_match(header || ',', '(?:' || field || ',)+') AND list_has_all(
           names, ['date', 'home_team', 'away_team', 'home_score', 'away_score', 'tournament']
         ) AS accepted,
         repeat(field || ',', len(names) - 1) || field || '(?:\r?\n|$)' AS record
  FROM bodies),
pieces AS (
  SELECT *, regexp_extract_all(whole[len(top) + 1:],
                               if(accepted, record || '|', '') || '[^\n]*\n|[^\n]+') AS texts
  FROM files),
kinds AS (
  SELECT file_id, whole, accepted,
         [CASE WHEN regexp_full_match(t, '\r?\n') THEN 'blank'
               WHEN accepted AND regexp_full_match(t, record) THEN 'record' ELSE 'broken' END
          FOR t IN texts] AS kinds,
         [len(string_split(t, chr(10))) - (t[-1] = chr(10))::INT FOR t IN texts] AS sizes
  FROM pieces),
tallies AS (
  SELECT file_id, accepted, ((whole <> '')::INT + coalesce(list_sum(sizes), 0))::BIGINT AS n_lines,
         len([k FOR k IN kinds IF k = 'record']) AS n_records,
         len([k FOR k IN kinds IF k = 'broken']) AS n_broken,
         (1 + list_sum(sizes[1:list_position(kinds, 'broken')]))::BIGINT AS first_broken_line
  FROM kinds)
SELECT file_id,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN NOT accepted THEN 'refused'
            WHEN n_broken > 0 THEN 'damaged' ELSE 'ok' END AS status,
       n_lines, n_records, n_broken, n_lines - n_records - n_broken AS n_other, first_broken_line
FROM tallies"""

BUILD_STORE_FROM_UPLOADS = rf"""
WITH RECURSIVE {_UPLOADED_CELLS},
dated AS (
  SELECT *, regexp_replace(v[1], '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1') AS iso FROM cells
  WHERE list_count(places) = 6 AND len(fields) = len(header)),
uploaded AS (
  SELECT row_number() OVER (ORDER BY file_id, line_no) AS match_id, pool_id,
         try_cast(iso AS DATE) AS match_date, v[2] AS home_team, v[3] AS away_team,
         if(regexp_full_match(v[4], '-?\d+(\.0+)?'), try_cast(v[4] AS INT), NULL) AS home_score,
         if(regexp_full_match(v[5], '-?\d+(\.0+)?'), try_cast(v[5] AS INT), NULL) AS away_score,
         v[6] AS tournament
  FROM dated
  WHERE regexp_full_match(iso, '\d\d\d\d-\d\d-\d\d') AND iso >= '0001'
    AND (v[4] IS NULL) = (home_score IS NULL) AND (v[5] IS NULL) = (away_score IS NULL)),
{prepared("uploaded")}, {team_log(source="prepared")},
counts AS (SELECT pool_id, team, count(DISTINCT match_id) AS n_matches FROM log_sides GROUP BY ALL)
SELECT pool_id, team, row_number() OVER (PARTITION BY pool_id ORDER BY team) AS list_no, n_matches,
       match_date AS last_match_date, form_pts_last5, avg_goal_diff_last5, team_rank
FROM log_last JOIN counts USING (pool_id, team)"""

DATASET_SUMMARY = f"""
SELECT pool_id, count(*) AS n_rows, count(*) FILTER ({USABLE}) AS n_usable,
       count(*) FILTER ({USABLE} AND year(match_date) >= 2002) AS n_since_2002,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM raw_matches GROUP BY ROLLUP (pool_id)"""

AUDIT_MATCH_HISTORY = """
SELECT * FROM (
  SELECT match_id, unnest([
    if(match_date IS NULL, 'missing_date', NULL),
    if(home_team IS NULL OR away_team IS NULL, 'missing_team', NULL),
    if(home_score IS NULL AND away_score IS NULL, 'unplayed', NULL),
    if((home_score IS NULL) <> (away_score IS NULL), 'half_score', NULL),
    if(home_score < 0 OR away_score < 0, 'negative_score', NULL),
    if(home_team = away_team, 'self_match', NULL),
    if(EXISTS (
      SELECT 1 FROM raw_matches o
      WHERE o.pool_id = m.pool_id AND o.match_date = m.match_date AND o.match_id <> m.match_id
        AND (m.home_team IN (o.home_team, o.away_team)
             OR m.away_team IN (o.home_team, o.away_team))), 'double_booked', NULL)]) AS issue,
    pool_id
  FROM raw_matches m)
WHERE issue IS NOT NULL"""

REPEATED_MATCH_ENTRIES = f"""
WITH entries AS (
  SELECT *, min(match_id) OVER same AS kept_match_id, count(*) OVER same AS n_entries
  FROM raw_matches WHERE {USABLE} AND home_team <> away_team
  WINDOW same AS (PARTITION BY pool_id, match_date, list_sort([home_team, away_team])))
SELECT e.match_id, e.kept_match_id, e.n_entries, e.home_team = k.away_team AS sides_swapped,
       if(sides_swapped, [e.away_score, e.home_score], [e.home_score, e.away_score])
         IS DISTINCT FROM [k.home_score, k.away_score] AS scores_differ
FROM entries e JOIN raw_matches k ON k.match_id = e.kept_match_id
WHERE e.match_id <> e.kept_match_id"""

MERGE_RESULT_UPDATES = f"WITH {MERGED_RESULTS} SELECT * FROM merged"

HEAD_TO_HEAD_RECORDS = f"""
WITH {CONTESTED}
SELECT pool_id, team AS team_a, opponent AS team_b, count(*) AS n_matches,
       count(*) FILTER (gf > ga) AS wins_a, count(*) FILTER (gf = ga) AS draws,
       count(*) FILTER (gf < ga) AS wins_b, sum(gf)::BIGINT AS goals_a, sum(ga)::BIGINT AS goals_b,
       max(match_date) AS last_date,
       last(CASE WHEN gf > ga THEN team WHEN gf < ga THEN opponent END
            ORDER BY match_date, match_id) AS last_winner
FROM contested_sides WHERE team < opponent GROUP BY ALL"""

SEASON_STANDINGS = f"""
WITH {CONTESTED},
seasons AS (
  SELECT pool_id, tournament, year(match_date)::INT AS match_year, team, count(*) AS played,
         count(*) FILTER (gf > ga) AS wins, count(*) FILTER (gf = ga) AS draws,
         count(*) FILTER (gf < ga) AS losses,
         sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
  FROM contested_sides WHERE tournament IS NOT NULL GROUP BY ALL)
SELECT *, 3 * wins + draws AS points,
       rank() OVER (PARTITION BY pool_id, tournament, match_year
         ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC) AS place
FROM seasons"""

TEAM_STREAKS = f"""
WITH {CONTESTED},
careers AS (
  SELECT pool_id, team,
         string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, ''
                    ORDER BY match_date, is_home DESC, match_id) AS career
  FROM contested_sides GROUP BY ALL)
SELECT pool_id, team,
       list_max([len(run) FOR run IN regexp_split_to_array(career, '[DL]')]) AS longest_wins,
       list_max([len(run) FOR run IN regexp_split_to_array(career, 'L')]) AS longest_unbeaten,
       list_max([len(run) FOR run IN regexp_split_to_array(career, '[WD]')]) AS longest_losses,
       career[-1] AS current_outcome,
       len(career) - len(rtrim(career, career[-1])) AS current_length
FROM careers"""

HOME_ADVANTAGE_TOTALS = f"""
WITH {CONTESTED}
SELECT pool_id, match_year, venue, count(*) AS n_matches,
       avg((home_score > away_score)::INT) AS home_win_share,
       avg((home_score = away_score)::INT) AS draw_share,
       avg((home_score < away_score)::INT) AS away_win_share,
       avg(home_score::BIGINT - away_score) AS mean_goal_margin
FROM (SELECT *, year(match_date)::INT AS match_year,
             CASE neutral WHEN true THEN 'neutral' WHEN false THEN 'home' ELSE 'unknown' END
               AS venue
      FROM contested)
GROUP BY CUBE (pool_id, match_year, venue)"""
