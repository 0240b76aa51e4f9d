-- uses: warehouse
c AS (
  SELECT p.full_name, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s JOIN players_w p ON p.player_id = s.player_id
  WHERE s.situation = 'Penalty' GROUP BY p.full_name
)
SELECT full_name, n AS penalties, g AS scored,
  sign(u) * ((2 * abs(u) * 1000 + 10000) // 20000) / 1000 AS total_xg,
  ((2 * g * 100 * 10 + n) // (2 * n)) / 10 AS conversion_pct,
  sign(g * 10000 - u) * ((2 * abs(g * 10000 - u) * 100 + 10000) // 20000) / 100 AS xg_delta
FROM c WHERE n >= 3 ORDER BY conversion_pct DESC, penalties DESC, full_name
