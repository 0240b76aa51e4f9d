-- uses: warehouse
shot_tm AS (SELECT match_id, team_id, sum(xg_units) AS u FROM shots_w GROUP BY match_id, team_id),
per_match AS (
  SELECT s.match_id, s.team_id, CAST(s.xg_for * 10000 AS BIGINT) AS su, coalesce(t.u, 0) AS u
  FROM stats_w s LEFT JOIN shot_tm t ON t.match_id = s.match_id AND t.team_id = s.team_id
),
g AS (
  SELECT k.team_name, m.season_name, count(*) AS matches, sum(p.su) AS su, sum(p.u) AS u
  FROM per_match p JOIN matches_w m ON m.match_id = p.match_id JOIN teams_w k ON k.team_id = p.team_id
  GROUP BY k.team_name, m.season_name
)
SELECT team_name, season_name, matches,
  sign(su) * ((2 * abs(su) * 100 + 10000) // 20000) / 100 AS stats_xg,
  sign(u) * ((2 * abs(u) * 100 + 10000) // 20000) / 100 AS shot_xg,
  sign(su - u) * ((2 * abs(su - u) * 100 + 10000) // 20000) / 100 AS xg_gap
FROM g ORDER BY abs(xg_gap) DESC, team_name, season_name
