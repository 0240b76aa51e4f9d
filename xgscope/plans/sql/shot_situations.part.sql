-- v4: predicted against actual conversion per situation, body part and season (at least 30 shots).
v4_totals AS (
  SELECT s.situation, s.body_part, m.season_name, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id
  GROUP BY s.situation, s.body_part, m.season_name
),
v4_base AS (
  SELECT situation, body_part, season_name, n AS shots, g AS goals,
    sign(u) * ((2 * abs(u) * 10000 + n * 10000) // (2 * n * 10000)) / 10000 AS avg_xg_per_shot,
    ((2 * g * 10000 + n) // (2 * n)) / 10000 AS actual_conv_rate
  FROM v4_totals WHERE n >= 30
),
v4 AS (
  SELECT *, CASE WHEN actual_conv_rate > avg_xg_per_shot THEN 'over_expected'
                 WHEN actual_conv_rate < avg_xg_per_shot THEN 'under_expected' ELSE 'on_expected' END AS verdict
  FROM v4_base
)
