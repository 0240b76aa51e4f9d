-- uses: warehouse, rolling_form
busiest AS (
  SELECT team_name FROM v5 GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 1
)
SELECT team_id, match_id, match_num, match_date, season_name, match_xg, match_goals, rolling_5_xg, rolling_5_goals,
  rolling_5_xg_delta, prev_match_xg
FROM v5 WHERE team_name = (SELECT team_name FROM busiest) ORDER BY match_date NULLS LAST, match_id
