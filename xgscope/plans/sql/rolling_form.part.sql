-- v5: per team and match, xG in thousandths with rolling sums over the last five matches with shots.
tm AS (
  SELECT s.team_id, s.match_id, count(*) AS n, sum(s.xg_units) AS u, sum(CAST(s.is_goal AS INTEGER)) AS g
  FROM shots_w s GROUP BY s.team_id, s.match_id
),
tm_rows AS (
  SELECT tm.team_id, tm.match_id, t.team_name, m.season_name, m.match_ts, CAST(m.match_ts AS DATE) AS match_date,
    sign(tm.u) * ((2 * abs(tm.u) * 1000 + 10000) // 20000) AS mx, tm.g, tm.n
  FROM tm JOIN matches_w m ON m.match_id = tm.match_id JOIN teams_w t ON t.team_id = tm.team_id
),
v5_milli AS (
  SELECT *,
    sum(mx) OVER w5 AS rx, sum(g) OVER w5 AS rg, sum(n) OVER w5 AS rn,
    lag(mx) OVER (PARTITION BY team_id ORDER BY match_ts NULLS LAST, match_id) AS prev_mx,
    CAST(row_number() OVER (PARTITION BY team_id, season_name ORDER BY match_ts NULLS LAST, match_id) AS INTEGER) AS match_num
  FROM tm_rows
  WINDOW w5 AS (PARTITION BY team_id ORDER BY match_ts NULLS LAST, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
v5 AS (
  SELECT team_id, match_id, team_name, season_name, match_date, match_ts, mx / 1000 AS match_xg, g AS match_goals,
    n AS match_shots, rx / 1000 AS rolling_5_xg, rg AS rolling_5_goals, (rg * 1000 - rx) / 1000 AS rolling_5_xg_delta,
    rn AS rolling_5_shots, match_num, prev_mx / 1000 AS prev_match_xg,
    sign(rx) * ((2 * abs(rx) * 100 + 1000) // 2000) / 100 AS rolling_xg_r2
  FROM v5_milli
)
