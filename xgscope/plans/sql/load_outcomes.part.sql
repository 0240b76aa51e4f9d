-- outcomes: per warehouse table, incoming keys accepted (reason NULL) or skipped, by reason.
shot_reasons AS (
  SELECT s.shot_id,
    CASE WHEN t.team_id IS NULL THEN 'no_team'
         WHEN s.xg IS NULL OR isnan(s.xg) THEN 'null_xg'
         WHEN s.match_id NOT IN (SELECT match_id FROM matches_w) THEN 'no_match'
         WHEN s.player_id NOT IN (SELECT player_id FROM players_w) THEN 'no_player' END AS reason
  FROM shot_latest s
  LEFT JOIN team_by_name t ON t.team_name = s.shooter_team AND s.shooter_team NOT IN ('', 'None', 'NA', 'null', 'nan')
),
match_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) AS n FROM match_vals) WHERE n = 1
),
match_reasons AS (
  SELECT m.match_id,
    CASE WHEN s.season_name IS NULL THEN 'no_season'
         WHEN m.home_team_id IS NULL OR m.away_team_id IS NULL
           OR m.home_team_id NOT IN (SELECT team_id FROM teams_w)
           OR m.away_team_id NOT IN (SELECT team_id FROM teams_w) THEN 'no_team' END AS reason
  FROM match_latest m LEFT JOIN seasons_w s ON s.season_name = m.season_name AND s.league = m.league
),
history_rows AS (
  SELECT t.*, k.team_id,
    CASE WHEN regexp_full_match(t.date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(t.date_text AS TIMESTAMP) END AS ts
  FROM team_history t LEFT JOIN teams_w k ON CAST(k.team_id AS VARCHAR) = t.team_name
),
history_skips AS (
  SELECT arg_max(reason, fetched_at) AS reason FROM (
    SELECT h.*, CASE WHEN h.team_id IS NULL THEN 'no_team' WHEN d.match_id IS NULL THEN 'no_match' END AS reason
    FROM history_rows h
    LEFT JOIN day_lookup d ON d.team_id = h.team_id AND d.h_a = h.h_a AND d.day = CAST(h.ts AS DATE)
  ) WHERE reason IS NOT NULL
  GROUP BY team_name, league, season, h_a, ts
),
outcomes AS (
  SELECT 'seasons' AS tbl, CAST(NULL AS VARCHAR) AS reason, count(*) AS n FROM seasons_w
  UNION ALL SELECT 'teams', NULL, count(*) FROM teams_w
  UNION ALL SELECT 'players', NULL, count(*) FROM players_w
  UNION ALL SELECT 'matches', reason, count(*) FROM match_reasons GROUP BY reason
  UNION ALL SELECT 'shots', reason, count(*) FROM shot_reasons GROUP BY reason
  UNION ALL SELECT 'team_match_stats', NULL, count(*) FROM stats_w
  UNION ALL SELECT 'team_match_stats', reason, count(*) FROM history_skips GROUP BY reason
)