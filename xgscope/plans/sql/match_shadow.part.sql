-- v3: each match with a shot, its shot-xG scoreline and luck verdict.
side_xg AS (
  SELECT s.match_id,
    sum(CASE WHEN s.team_id = m.home_team_id THEN s.xg_units END) AS hu,
    sum(CASE WHEN s.team_id = m.away_team_id THEN s.xg_units END) AS au
  FROM shots_w s JOIN matches_w m ON m.match_id = s.match_id
  GROUP BY s.match_id
),
v3_base AS (
  SELECT m.match_id, th.team_name AS home_team, ta.team_name AS away_team, m.season_name,
    CAST(m.match_ts AS DATE) AS match_date, m.match_ts, m.home_goals, m.away_goals,
    sign(x.hu) * ((2 * abs(x.hu) * 100 + 10000) // 20000) / 100 AS home_xg,
    sign(x.au) * ((2 * abs(x.au) * 100 + 10000) // 20000) / 100 AS away_xg
  FROM matches_w m JOIN side_xg x ON x.match_id = m.match_id
  JOIN teams_w th ON th.team_id = m.home_team_id JOIN teams_w ta ON ta.team_id = m.away_team_id
),
v3 AS (
  SELECT match_id, home_team, away_team, season_name, match_date, home_goals, away_goals, home_xg, away_xg,
    CASE WHEN home_goals > away_goals THEN 'home' WHEN away_goals > home_goals THEN 'away' ELSE 'draw' END AS actual_winner,
    CASE WHEN home_xg > away_xg THEN 'home' WHEN away_xg > home_xg THEN 'away' ELSE 'draw' END AS xg_winner,
    CASE WHEN home_goals > away_goals AND home_xg < away_xg THEN 'home_lucky_win'
         WHEN away_goals > home_goals AND away_xg < home_xg THEN 'away_lucky_win'
         WHEN home_goals = away_goals AND abs(home_xg - away_xg) > 1 THEN 'misleading_draw'
         WHEN home_goals > away_goals AND home_xg > away_xg THEN 'deserved_home_win'
         WHEN away_goals > home_goals AND away_xg > home_xg THEN 'deserved_away_win'
         ELSE 'draw_matched_xg' END AS verdict
  FROM v3_base
)
