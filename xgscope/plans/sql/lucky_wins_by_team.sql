-- uses: warehouse, match_shadow
SELECT team_name, count(*) AS lucky_wins FROM (
  SELECT CASE WHEN actual_winner = 'home' THEN home_team ELSE away_team END AS team_name FROM v3
  WHERE (actual_winner = 'home' AND home_xg < away_xg) OR (actual_winner = 'away' AND away_xg < home_xg)
) GROUP BY team_name ORDER BY lucky_wins DESC, team_name LIMIT 15
