-- uses: warehouse
SELECT m.match_id, m.home_goals, m.away_goals, m.home_xg, m.away_xg,
  count(s.shot_id) AS shots, count(*) FILTER (s.is_goal) AS goals,
  CAST(coalesce(sum(s.xg_value), 0) AS DECIMAL(20,4)) AS shot_xg
FROM matches_w m LEFT JOIN shots_w s ON s.match_id = m.match_id
GROUP BY ALL
