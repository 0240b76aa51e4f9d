-- uses: warehouse, rolling_form
busiest AS (
  SELECT team_name FROM v5 GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 1
)
SELECT team_id, match_id, season_name, match_num, match_date, match_xg, match_goals, rolling_5_xg, rolling_5_goals,
  rolling_5_xg_delta
FROM v5 WHERE team_name = (SELECT team_name FROM busiest) AND match_num >= 5 ORDER BY match_date, match_id
