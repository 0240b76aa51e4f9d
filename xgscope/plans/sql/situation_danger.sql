-- uses: warehouse
c AS (
  SELECT situation, count(*) AS n, sum(xg_units) AS u, sum(CAST(is_goal AS INTEGER)) AS g FROM shots_w GROUP BY situation
),
t AS (SELECT sum(n) AS total FROM c)
SELECT situation, n AS total_shots,
  sign(u) * ((2 * abs(u) * 10000 + n * 10000) // (2 * n * 10000)) / 10000 AS avg_xg,
  g AS goals,
  ((2 * g * 100 * 100 + n) // (2 * n)) / 100 AS conversion_pct,
  sign(u) * ((2 * abs(u) * 10 + 10000) // 20000) / 10 AS total_xg,
  ((2 * n * 100 * 10 + total) // (2 * total)) / 10 AS shot_share_pct
FROM c, t ORDER BY avg_xg DESC, situation
