-- The warehouse rebuilt from the raw feeds: seasons_w, teams_w, players_w, matches_w, shots_w.
-- A Python dict literal is recognised by one regular expression and a key's value by another.
seasons_w AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(season, '[0-9]{4}')
         THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name,
    league
  FROM season_calendar
),
match_text AS (
  SELECT
    id AS match_id, fetched_at, league,
    CASE WHEN regexp_full_match(season, '[0-9]{4}')
         THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(datetime AS TIMESTAMP) END AS match_ts,
    CASE WHEN regexp_full_match(h, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}') THEN h END AS h,
    CASE WHEN regexp_full_match(a, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}') THEN a END AS a,
    CASE WHEN regexp_full_match(goals, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}') THEN goals END AS goals,
    CASE WHEN regexp_full_match(xG, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}') THEN xG END AS xg_text,
    CASE WHEN regexp_full_match(forecast, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}') THEN forecast END AS forecast
  FROM match_feed
),
match_vals AS (
  SELECT
    match_id, fetched_at, league, season_name, match_ts,
    CASE WHEN h IS NULL OR NOT regexp_matches(h, '[{,]\s*''id''\s*:') THEN 0
         WHEN regexp_matches(h, '[{,]\s*''id''\s*:\s*None') THEN NULL
         ELSE CAST(TRY_CAST(regexp_extract(h, '[{,]\s*''id''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) AS BIGINT) END AS home_team_id,
    CASE WHEN a IS NULL OR NOT regexp_matches(a, '[{,]\s*''id''\s*:') THEN 0
         WHEN regexp_matches(a, '[{,]\s*''id''\s*:\s*None') THEN NULL
         ELSE CAST(TRY_CAST(regexp_extract(a, '[{,]\s*''id''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) AS BIGINT) END AS away_team_id,
    CASE WHEN h IS NULL OR NOT regexp_matches(h, '[{,]\s*''title''\s*:') THEN ''
         WHEN regexp_matches(h, '[{,]\s*''title''\s*:\s*None') THEN NULL
         ELSE replace(replace(regexp_extract(h, '[{,]\s*''title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 2)
                              || regexp_extract(h, '[{,]\s*''title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 4),
                              '\''', ''''), '\xa0', chr(160)) END AS home_team_name,
    CASE WHEN a IS NULL OR NOT regexp_matches(a, '[{,]\s*''title''\s*:') THEN ''
         WHEN regexp_matches(a, '[{,]\s*''title''\s*:\s*None') THEN NULL
         ELSE replace(replace(regexp_extract(a, '[{,]\s*''title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 2)
                              || regexp_extract(a, '[{,]\s*''title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 4),
                              '\''', ''''), '\xa0', chr(160)) END AS away_team_name,
    CASE WHEN goals IS NULL OR NOT regexp_matches(goals, '[{,]\s*''h''\s*:') THEN 0
         WHEN regexp_matches(goals, '[{,]\s*''h''\s*:\s*None') THEN NULL
         ELSE CAST(TRY_CAST(regexp_extract(goals, '[{,]\s*''h''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) AS INTEGER) END AS home_goals,
    CASE WHEN goals IS NULL OR NOT regexp_matches(goals, '[{,]\s*''a''\s*:') THEN 0
         WHEN regexp_matches(goals, '[{,]\s*''a''\s*:\s*None') THEN NULL
         ELSE CAST(TRY_CAST(regexp_extract(goals, '[{,]\s*''a''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) AS INTEGER) END AS away_goals,
    CASE WHEN xg_text IS NULL OR NOT regexp_matches(xg_text, '[{,]\s*''h''\s*:') THEN 0
         WHEN regexp_matches(xg_text, '[{,]\s*''h''\s*:\s*None') THEN NULL
         ELSE round_even(TRY_CAST(regexp_extract(xg_text, '[{,]\s*''h''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) * 10000, 0) / 10000 END AS home_xg,
    CASE WHEN xg_text IS NULL OR NOT regexp_matches(xg_text, '[{,]\s*''a''\s*:') THEN 0
         WHEN regexp_matches(xg_text, '[{,]\s*''a''\s*:\s*None') THEN NULL
         ELSE round_even(TRY_CAST(regexp_extract(xg_text, '[{,]\s*''a''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) * 10000, 0) / 10000 END AS away_xg,
    CASE WHEN h IS NULL OR NOT regexp_matches(h, '[{,]\s*''short_title''\s*:') THEN ''
         WHEN regexp_matches(h, '[{,]\s*''short_title''\s*:\s*None') THEN NULL
         ELSE replace(replace(regexp_extract(h, '[{,]\s*''short_title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 2)
                              || regexp_extract(h, '[{,]\s*''short_title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 4),
                              '\''', ''''), '\xa0', chr(160)) END AS home_team_short,
    CASE WHEN a IS NULL OR NOT regexp_matches(a, '[{,]\s*''short_title''\s*:') THEN ''
         WHEN regexp_matches(a, '[{,]\s*''short_title''\s*:\s*None') THEN NULL
         ELSE replace(replace(regexp_extract(a, '[{,]\s*''short_title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 2)
                              || regexp_extract(a, '[{,]\s*''short_title''\s*:\s*(''(([^''\\]|\\.)*)''|"(([^"\\]|\\.)*)")', 4),
                              '\''', ''''), '\xa0', chr(160)) END AS away_team_short,
    CASE WHEN forecast IS NULL OR NOT regexp_matches(forecast, '[{,]\s*''w''\s*:') THEN 0
         WHEN regexp_matches(forecast, '[{,]\s*''w''\s*:\s*None') THEN NULL
         ELSE round_even(TRY_CAST(regexp_extract(forecast, '[{,]\s*''w''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) * 10000, 0) / 10000 END AS forecast_w,
    CASE WHEN forecast IS NULL OR NOT regexp_matches(forecast, '[{,]\s*''d''\s*:') THEN 0
         WHEN regexp_matches(forecast, '[{,]\s*''d''\s*:\s*None') THEN NULL
         ELSE round_even(TRY_CAST(regexp_extract(forecast, '[{,]\s*''d''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) * 10000, 0) / 10000 END AS forecast_d,
    CASE WHEN forecast IS NULL OR NOT regexp_matches(forecast, '[{,]\s*''l''\s*:') THEN 0
         WHEN regexp_matches(forecast, '[{,]\s*''l''\s*:\s*None') THEN NULL
         ELSE round_even(TRY_CAST(regexp_extract(forecast, '[{,]\s*''l''\s*:\s*(''|")?([-+0-9.eE]+)', 2) AS DOUBLE) * 10000, 0) / 10000 END AS forecast_l
  FROM match_text
),
team_candidates AS (
  SELECT home_team_id AS team_id, home_team_name AS team_name, home_team_short AS short_name, league,
    0 AS side, season_name, match_ts, match_id, fetched_at
  FROM match_vals WHERE home_team_id IS NOT NULL
  UNION ALL
  SELECT away_team_id, away_team_name, away_team_short, league, 1, season_name, match_ts, match_id, fetched_at
  FROM match_vals WHERE away_team_id IS NOT NULL
),
teams_w AS (
  SELECT team_id, team_name, short_name, league FROM (
    SELECT team_id, team_name, short_name, league, row_number() OVER (
      PARTITION BY team_id ORDER BY side, season_name NULLS FIRST, match_ts NULLS LAST, match_id, fetched_at) AS n
    FROM team_candidates) WHERE n = 1
),
players_w AS (
  SELECT player_id, full_name, position FROM (
    SELECT id AS player_id, player_name AS full_name,
      CASE WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13))), 'GK') THEN 'GK'
           WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13))), 'D') THEN 'DF'
           WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13))), 'M') THEN 'MF'
           WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13))), 'F') THEN 'FW'
           ELSE 'Unknown' END AS position,
      row_number() OVER (PARTITION BY id ORDER BY
        CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN season END DESC NULLS LAST, fetched_at DESC, league DESC,
        player_name DESC, position DESC) AS n
    FROM player_feed) WHERE n = 1
),
matches_w AS (
  SELECT m.match_id, m.season_name, m.league, m.match_ts, m.home_team_id, m.away_team_id, m.home_goals, m.away_goals,
         CAST(m.home_xg AS DECIMAL(6,4)) AS home_xg, CAST(m.away_xg AS DECIMAL(6,4)) AS away_xg,
         CAST(m.forecast_w AS DECIMAL(5,4)) AS forecast_w, CAST(m.forecast_d AS DECIMAL(5,4)) AS forecast_d,
         CAST(m.forecast_l AS DECIMAL(5,4)) AS forecast_l
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) AS n FROM match_vals) m
  JOIN seasons_w s ON s.season_name = m.season_name AND s.league = m.league
  WHERE m.n = 1
    AND m.home_team_id IN (SELECT team_id FROM teams_w)
    AND m.away_team_id IN (SELECT team_id FROM teams_w)
),
shot_latest AS (
  SELECT * FROM (
    SELECT id AS shot_id, match_id, player_id, fetched_at,
      CASE WHEN h_a = 'h' THEN h_team ELSE a_team END AS shooter_team,
      round_even(xG * 10000, 0) / 10000 AS xg,
      coalesce(result = 'Goal', false) AS is_goal,
      CASE WHEN situation IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE situation END AS situation,
      CASE WHEN shotType IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE shotType END AS body_part,
      CASE WHEN result IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE result END AS result,
      minute, round_even(X * 10000, 0) / 10000 AS x, round_even(Y * 10000, 0) / 10000 AS y,
      CASE WHEN player_assisted IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE player_assisted END AS player_assisted,
      CASE WHEN lastAction IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE lastAction END AS last_action,
      row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS n
    FROM shot_feed
    WHERE result IS DISTINCT FROM 'OwnGoal') WHERE n = 1
),
team_by_name AS (SELECT team_name, max(team_id) AS team_id FROM teams_w GROUP BY team_name),
shots_w AS (
  SELECT s.shot_id, s.match_id, s.player_id, t.team_id, CAST(s.xg AS DECIMAL(6,4)) AS xg_value,
         CAST(round(s.xg * 10000) AS BIGINT) AS xg_units, s.is_goal, s.result, s.situation, s.body_part, s.minute,
         CAST(s.x AS DECIMAL(5,4)) AS x_coord, CAST(s.y AS DECIMAL(5,4)) AS y_coord, s.player_assisted, s.last_action
  FROM shot_latest s
  JOIN team_by_name t ON t.team_name = s.shooter_team
  WHERE s.shooter_team NOT IN ('', 'None', 'NA', 'null', 'nan')
    AND s.xg IS NOT NULL AND NOT isnan(s.xg)
    AND s.match_id IN (SELECT match_id FROM matches_w)
    AND s.player_id IN (SELECT player_id FROM players_w)
),
team_history AS (
  SELECT e.key AS team_name, p.league, p.season, p.fetched_at,
    json_extract_string(h.value, '$.h_a') AS h_a,
    TRY_CAST(json_extract(h.value, '$.xG') AS DOUBLE) AS xg,
    json_extract_string(h.value, '$.date') AS date_text,
    h.value AS entry
  FROM team_payloads p, json_each(p.payload) e, json_each(json_extract(e.value, '$.history')) h
  WHERE json_valid(p.payload)
),
day_lookup AS (
  SELECT CAST(match_ts AS DATE) AS day, 'h' AS h_a, home_team_id AS team_id, min(match_id) AS match_id,
    arg_min(match_ts, match_id) AS kickoff
  FROM matches_w WHERE match_ts IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT CAST(match_ts AS DATE), 'a', away_team_id, min(match_id), arg_min(match_ts, match_id)
  FROM matches_w WHERE match_ts IS NOT NULL GROUP BY 1, 2, 3
),
stats_w AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT d.match_id, d.team_id, t.h_a, t.entry, CAST(t.xg4 AS DECIMAL(6,4)) AS xg_for,
      row_number() OVER (PARTITION BY d.match_id, d.team_id
                         ORDER BY t.fetched_at DESC, coalesce(t.ts = d.kickoff, false) DESC, t.ts DESC, t.xg4 DESC) AS n
    FROM (SELECT *, round_even(xg * 10000, 0) / 10000 AS xg4,
            CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                 THEN TRY_CAST(date_text AS TIMESTAMP) END AS ts
          FROM team_history) t
    JOIN teams_w k ON CAST(k.team_id AS VARCHAR) = t.team_name
    JOIN day_lookup d ON d.team_id = k.team_id AND d.h_a = t.h_a AND d.day = CAST(t.ts AS DATE)
  ) WHERE n = 1
)
