-- uses: warehouse, team_season
SELECT * FROM v1 ORDER BY season_name, xg_delta DESC, team_name
