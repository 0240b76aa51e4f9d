-- uses: warehouse, rolling_form
SELECT team_id, match_id, team_name, season_name, match_date, match_xg, match_goals, match_shots, rolling_5_xg,
  rolling_5_goals, rolling_5_xg_delta, rolling_5_shots, match_num FROM v5
