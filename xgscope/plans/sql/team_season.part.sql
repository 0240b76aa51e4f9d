-- v1: goals against xG per team name and season name.
ts_totals AS (
  SELECT t.team_name, m.season_name, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id JOIN teams_w t ON t.team_id = s.team_id
  GROUP BY t.team_name, m.season_name
),
v1 AS (
  SELECT team_name, season_name, n AS total_shots,
    sign(u) * ((2 * abs(u) * 100 + 10000) // 20000) / 100 AS total_xg,
    g AS actual_goals,
    sign(g * 10000 - u) * ((2 * abs(g * 10000 - u) * 100 + 10000) // 20000) / 100 AS xg_delta,
    CASE WHEN u <> 0 THEN sign(g) * sign(u) * ((2 * abs(g) * 10000 * 1000 + abs(u)) // (2 * abs(u))) / 1000 END AS conversion_ratio
  FROM ts_totals
)
