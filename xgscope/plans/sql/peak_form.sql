-- uses: warehouse, rolling_form
SELECT team_name, season_name, match_date, match_num, rolling_xg_r2 AS rolling_5_xg, rolling_5_goals
FROM v5 WHERE match_num >= 5 ORDER BY rolling_xg_r2 DESC, team_name, match_date, match_id LIMIT 10
