-- uses: warehouse, team_season
SELECT team_name, total_shots, total_xg, actual_goals, xg_delta, conversion_ratio FROM v1
WHERE season_name = '2023/24' ORDER BY xg_delta DESC, team_name
