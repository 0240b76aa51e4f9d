-- pts: shot totals per player, team and season; v2: finishing of groups with at least 20 shots.
pts AS (
  SELECT s.player_id, s.team_id, m.season_name, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id
  GROUP BY s.player_id, s.team_id, m.season_name
),
v2_base AS (
  SELECT p.player_id, p.full_name, p.position, x.team_id, t.team_name, x.season_name, x.n AS shots, x.g AS goals,
    sign(x.u) * ((2 * abs(x.u) * 100 + 10000) // 20000) / 100 AS xg,
    sign(x.g * 10000 - x.u) * ((2 * abs(x.g * 10000 - x.u) * 100 + 10000) // 20000) / 100 AS xg_delta,
    CASE WHEN x.u <> 0 THEN sign(x.g) * sign(x.u) * ((2 * abs(x.g) * 10000 * 1000 + abs(x.u)) // (2 * abs(x.u))) / 1000 END AS finishing_ratio
  FROM pts x JOIN players_w p ON p.player_id = x.player_id JOIN teams_w t ON t.team_id = x.team_id
  WHERE x.n >= 20
),
v2 AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season_name ORDER BY xg_delta DESC) AS INTEGER) AS season_rank FROM v2_base
)
