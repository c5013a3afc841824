"""DuckDB predicates and CTEs shared by the ``*_sql`` modules."""

USABLE = "match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"
SCORED = "home_score IS NOT NULL AND away_score IS NOT NULL"
WELL_FORMED = (
    "p_away BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_home BETWEEN 0 AND 1"
)

CONTESTED = f"""contested AS (
  SELECT * FROM raw_matches WHERE {USABLE} AND {SCORED} AND home_team <> away_team),
contested_sides AS (
  SELECT match_id, pool_id, match_date, tournament, 1 AS is_home, home_team AS team,
         away_team AS opponent, home_score::BIGINT AS gf, away_score::BIGINT AS ga FROM contested
  UNION ALL
  SELECT match_id, pool_id, match_date, tournament, 0, away_team, home_team, away_score, home_score
  FROM contested)"""

MERGED_RESULTS = """winners AS (
  SELECT * FROM result_updates
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, update_id DESC) = 1),
merged AS (
  SELECT match_id, pool_id, match_date, home_team, away_team, home_score, away_score, tournament,
         'kept' AS origin
  FROM raw_matches ANTI JOIN winners USING (match_id)
  UNION ALL
  SELECT match_id, pool_id, match_date, home_team, away_team, home_score, away_score, tournament,
         if(match_id IN (SELECT match_id FROM raw_matches), 'replaced', 'added')
  FROM winners WHERE NOT withdrawn)"""

SETTLED_TIPS = f"""settled AS (
  SELECT t.*, m.match_date,
         CASE WHEN home_score > away_score THEN 2 WHEN home_score = away_score THEN 1 ELSE 0 END
           AS result,
         CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 0 WHEN p_draw >= p_home THEN 1
              ELSE 2 END AS prediction,
         -ln(greatest([p_away, p_draw, p_home][result + 1], 1e-15)) AS loss
  FROM (SELECT DISTINCT * FROM match_tips WHERE {WELL_FORMED}) t
  JOIN raw_matches m USING (match_id) WHERE {SCORED})"""


def percent(probability_expr: str) -> str:
    """Return SQL converting a probability to a percentage, rounded half-even to one decimal."""
    return f"round_even(round(1000 * {probability_expr}, 9), 0) / 10"


def elo(
    name: str = "rated",
    source: str = "raw_matches",
    order: str = "match_date, match_id",
    steps: str = "[20]",
) -> str:
    """Build Elo CTEs: ``name`` (pre-match ratings) and ``name_steps`` (post-match team ratings).

    A recursive CTE updates one list of ratings per pool and K-factor after each match.
    """
    return f"""{name}_input AS MATERIALIZED (SELECT * FROM {source} WHERE {USABLE}),
{name}_teams AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY team) AS i
  FROM (SELECT DISTINCT pool_id, unnest([home_team, away_team]) AS team FROM {name}_input)),
{name}_games AS MATERIALIZED (
  SELECT m.*, h.i AS h, a.i AS a,
         row_number() OVER (PARTITION BY m.pool_id ORDER BY {order}) AS n,
         CASE WHEN home_score > away_score THEN 1 WHEN home_score = away_score THEN 0.5
              ELSE 0 END::DOUBLE AS s
  FROM {name}_input m
  JOIN {name}_teams h ON h.pool_id = m.pool_id AND h.team = m.home_team
  JOIN {name}_teams a ON a.pool_id = m.pool_id AND a.team = m.away_team),
{name}_states(pool_id, k, n, r) AS (
  SELECT pool_id, unnest({steps}), 0::BIGINT, list(1500::DOUBLE) FROM {name}_teams GROUP BY pool_id
  UNION ALL
  SELECT g.pool_id, k, g.n,
         list_transform(r, lambda x, i: x + CASE i WHEN a THEN -1 WHEN h THEN 1 ELSE 0 END * moved)
  FROM (SELECT g.pool_id, g.n, k, r, h, a,
               k * (s - 1 / (1 + pow(10, (r[a] - r[h]) / 400))) AS moved
        FROM {name}_states t JOIN {name}_games g ON g.pool_id = t.pool_id AND g.n = t.n + 1) g),
{name} AS MATERIALIZED (
  SELECT g.*, k, r[h] AS home_elo, r[a] AS away_elo, 1 / (1 + pow(10, (r[a] - r[h]) / 400)) AS e
  FROM {name}_games g JOIN {name}_states t ON g.pool_id = t.pool_id AND g.n = t.n + 1),
{name}_steps AS (
  SELECT *, home_team AS team, home_elo + k * (s - e) AS rating FROM {name} WHERE h <> a
  UNION ALL
  SELECT *, away_team, away_elo - k * (s - e) FROM {name})"""


def prepared(source: str) -> str:
    """Build CTEs ``ranked`` (results with yearly ranks) and ``prepared`` (those from 2002 on)."""
    return f"""{elo(source=source)},
ranked AS (
  SELECT match_id, pool_id, match_date, home_team, away_team,
         home_score AS home_goals, away_score AS away_goals,
         row_number() OVER (PARTITION BY pool_id, year(match_date)
           ORDER BY round(home_elo, 6) DESC, match_date, match_id)::DOUBLE AS home_rank,
         row_number() OVER (PARTITION BY pool_id, year(match_date)
           ORDER BY round(away_elo, 6) DESC, match_date, match_id)::DOUBLE AS away_rank,
         tournament
  FROM rated),
prepared AS (SELECT * FROM ranked WHERE year(match_date) >= 2002)"""


PREPARED_MATCHES = prepared("raw_matches")


def team_log(name: str = "log", source: str = "ranked_matches") -> str:
    """Build CTEs ``name`` (form per match and side) and ``name_last`` (latest row per team)."""
    return f"""{name}_sides AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1
                 ELSE 0 END AS points,
         goals_for::BIGINT - goals_against AS goal_diff
  FROM (SELECT match_id, 1 AS is_home, pool_id, match_date, home_team AS team,
               away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against,
               home_rank AS team_rank, away_rank AS opponent_rank, tournament
        FROM {source} WHERE {USABLE}
        UNION ALL
        SELECT match_id, 0, pool_id, match_date, away_team, home_team, away_goals, home_goals,
               away_rank, home_rank, tournament
        FROM {source} WHERE {USABLE})),
{name} AS (
  SELECT *, avg(points::DOUBLE) OVER recent AS form_pts_last5,
         avg(goal_diff::DOUBLE) OVER recent AS avg_goal_diff_last5
  FROM {name}_sides
  WINDOW recent AS (PARTITION BY pool_id, team ORDER BY match_date, is_home DESC, match_id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
{name}_last AS (
  SELECT *, count(*) OVER (PARTITION BY pool_id, team) AS n_rows FROM {name}
  QUALIFY row_number() OVER (PARTITION BY pool_id, team
                             ORDER BY match_date DESC, is_home, match_id DESC) = 1)"""
