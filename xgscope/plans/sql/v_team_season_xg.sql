-- uses: warehouse, team_season
SELECT * FROM v1
