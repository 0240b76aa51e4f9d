-- uses: warehouse
c AS (
  SELECT m.season_name, s.situation, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id GROUP BY m.season_name, s.situation
)
SELECT season_name, situation, n AS shots,
  sign(u) * ((2 * abs(u) * 10000 + n * 10000) // (2 * n * 10000)) / 10000 AS avg_xg,
  ((2 * g * 100 * 100 + n) // (2 * n)) / 100 AS conversion_pct
FROM c ORDER BY season_name, avg_xg DESC, situation
