-- Processed players.
SELECT id AS player_id, player_name AS full_name,
  round_even(xG * 10000, 0) / 10000 AS xG, round_even(xA * 10000, 0) / 10000 AS xA,
  round_even(npxG * 10000, 0) / 10000 AS npxG, round_even(xGChain * 10000, 0) / 10000 AS xGChain,
  round_even(xGBuildup * 10000, 0) / 10000 AS xGBuildup,
  CASE WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'GK') THEN 'GK'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'D') THEN 'DF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'M') THEN 'MF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'F') THEN 'FW'
       ELSE 'Unknown' END AS position,
  trim(CASE WHEN strpos(team_title, ',') > 0 THEN regexp_extract(team_title, ',([^,]*)$', 1) ELSE team_title END, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS team_name,
  CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name, games, time, league, fetched_at
FROM player_feed
