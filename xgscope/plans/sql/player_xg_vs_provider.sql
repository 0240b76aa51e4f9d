-- uses: warehouse
ours AS (
  SELECT player_id, season_name, count(*) AS shots, sum(xg_value) AS xg, sum(xg_value) FILTER (situation IS DISTINCT FROM 'Penalty') AS npxg
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id GROUP BY ALL
),
once AS (
  SELECT id, league, season, any_value(CAST(round_even(xG * 10000, 0) / 10000 AS DECIMAL(20,4))) AS xg,
    any_value(CAST(round_even(npxG * 10000, 0) / 10000 AS DECIMAL(20,4))) AS npxg
  FROM player_feed GROUP BY ALL
),
theirs AS (
  SELECT id AS player_id, CASE WHEN regexp_full_match(season, '[0-9]{4}')
    THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name,
    sum(xg) AS xg, sum(npxg) AS npxg
  FROM once GROUP BY ALL
),
keys AS (SELECT player_id, season_name FROM ours UNION SELECT player_id, season_name FROM theirs)
SELECT k.player_id, k.season_name, full_name, coalesce(shots, 0) AS shots, coalesce(o.xg, 0) AS shot_xg, t.xg AS provider_xg,
  coalesce(o.xg, 0) - t.xg AS xg_gap, coalesce(o.npxg, 0) AS shot_npxg, t.npxg AS provider_npxg, coalesce(o.npxg, 0) - t.npxg AS npxg_gap
FROM keys k LEFT JOIN ours o ON o.player_id = k.player_id AND o.season_name IS NOT DISTINCT FROM k.season_name
  LEFT JOIN theirs t ON t.player_id = k.player_id AND t.season_name IS NOT DISTINCT FROM k.season_name
  LEFT JOIN players_w p ON p.player_id = k.player_id
