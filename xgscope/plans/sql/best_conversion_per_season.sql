-- uses: warehouse, team_season
SELECT season_name, team_name, conversion_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY season_name ORDER BY conversion_ratio DESC NULLS FIRST, team_name) AS k FROM v1
) WHERE k = 1 ORDER BY season_name
