-- uses: warehouse, player_finishing
named AS (
  SELECT p.full_name, p.position, t.team_name, x.season_name, sum(x.n) AS n, sum(x.u) AS u, sum(x.g) AS g
  FROM pts x JOIN players_w p ON p.player_id = x.player_id JOIN teams_w t ON t.team_id = x.team_id
  GROUP BY p.full_name, p.position, t.team_name, x.season_name
)
SELECT full_name, position, team_name, season_name, n AS shots, g AS goals,
  sign(u) * ((2 * abs(u) * 100 + 10000) // 20000) / 100 AS xg,
  sign(g * 10000 - u) * ((2 * abs(g * 10000 - u) * 100 + 10000) // 20000) / 100 AS xg_delta,
  CASE WHEN u <> 0 THEN sign(g) * sign(u) * ((2 * abs(g) * 10000 * 1000 + abs(u)) // (2 * abs(u))) / 1000 END AS finishing_ratio
FROM named WHERE n >= 20
ORDER BY xg_delta ASC, full_name, team_name, season_name, position LIMIT 10
