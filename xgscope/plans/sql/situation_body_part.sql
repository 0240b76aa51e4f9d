-- uses: warehouse
c AS (
  SELECT situation, body_part, count(*) AS n, sum(xg_units) AS u, sum(CAST(is_goal AS INTEGER)) AS g
  FROM shots_w GROUP BY situation, body_part
),
r AS (
  SELECT situation, body_part, n AS shots, g AS goals,
    sign(u) * ((2 * abs(u) * 10000 + n * 10000) // (2 * n * 10000)) / 10000 AS avg_xg_per_shot,
    ((2 * g * 10000 + n) // (2 * n)) / 10000 AS actual_conv_rate,
    sign(u) * ((2 * abs(u) * 100 * 100 + n * 10000) // (2 * n * 10000)) / 100 AS model_conv_pct,
    ((2 * g * 100 * 100 + n) // (2 * n)) / 100 AS actual_conv_pct
  FROM c WHERE n >= 50
)
SELECT *, CASE WHEN actual_conv_rate > avg_xg_per_shot THEN 'over_expected'
               WHEN actual_conv_rate < avg_xg_per_shot THEN 'under_expected' ELSE 'on_expected' END AS verdict
FROM r ORDER BY avg_xg_per_shot DESC, situation, body_part
