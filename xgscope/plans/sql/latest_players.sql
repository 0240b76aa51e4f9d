-- Each player's latest season row.
WITH latest AS (
  SELECT * FROM (
    SELECT id AS player_id, player_name AS full_name, CASE WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'GK') THEN 'GK'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'D') THEN 'DF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'M') THEN 'MF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'F') THEN 'FW'
       ELSE 'Unknown' END AS position,
      trim(CASE WHEN strpos(team_title, ',') > 0 THEN regexp_extract(team_title, ',([^,]*)$', 1) ELSE team_title END, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS team_name,
      CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name, league,
      row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END DESC NULLS LAST, fetched_at DESC, league DESC) AS n
    FROM player_feed) WHERE n = 1
)
SELECT player_id, full_name, position, team_name, season_name, league FROM latest
