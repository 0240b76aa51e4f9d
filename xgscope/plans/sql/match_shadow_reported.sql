-- uses: warehouse
shot_matches AS (SELECT DISTINCT match_id FROM shots_w),
base AS (
  SELECT m.match_id, th.team_name AS home_team, ta.team_name AS away_team, m.season_name,
    CAST(m.match_ts AS DATE) AS match_date, m.match_ts, m.home_goals, m.away_goals, m.home_xg AS hx, m.away_xg AS ax
  FROM matches_w m JOIN shot_matches s ON s.match_id = m.match_id
  JOIN teams_w th ON th.team_id = m.home_team_id JOIN teams_w ta ON ta.team_id = m.away_team_id
)
SELECT match_id, home_team, away_team, season_name, match_date, home_goals, away_goals,
  sign(CAST(hx * 10000 AS BIGINT)) * ((2 * abs(CAST(hx * 10000 AS BIGINT)) * 100 + 10000) // 20000) / 100 AS home_xg,
  sign(CAST(ax * 10000 AS BIGINT)) * ((2 * abs(CAST(ax * 10000 AS BIGINT)) * 100 + 10000) // 20000) / 100 AS away_xg,
  CASE WHEN home_goals > away_goals THEN 'home' WHEN away_goals > home_goals THEN 'away' ELSE 'draw' END AS actual_winner,
  CASE WHEN hx > ax THEN 'home' WHEN ax > hx THEN 'away' ELSE 'draw' END AS xg_winner,
  CASE WHEN home_goals > away_goals AND hx < ax THEN 'home_lucky_win'
       WHEN away_goals > home_goals AND ax < hx THEN 'away_lucky_win'
       WHEN home_goals = away_goals AND abs(hx - ax) > 1 THEN 'misleading_draw'
       WHEN home_goals > away_goals AND hx > ax THEN 'deserved_home_win'
       WHEN away_goals > home_goals AND ax > hx THEN 'deserved_away_win'
       ELSE 'draw_matched_xg' END AS verdict
FROM base ORDER BY match_ts NULLS LAST, match_id LIMIT 20
