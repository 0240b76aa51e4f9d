-- uses: warehouse, team_season
SELECT * FROM v1 ORDER BY xg_delta ASC, team_name, season_name LIMIT 10
