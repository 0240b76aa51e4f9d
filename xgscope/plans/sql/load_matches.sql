-- uses: warehouse
season_ids AS (
  SELECT CAST(row_number() OVER (ORDER BY season_name NULLS FIRST, league NULLS FIRST) AS BIGINT) AS season_id,
    season_name, league
  FROM seasons_w
)
SELECT m.match_id, s.season_id, m.home_team_id, m.away_team_id, m.match_ts AS match_date, CAST(NULL AS INTEGER) AS gw,
  m.home_goals, m.away_goals, m.home_xg, m.away_xg, m.forecast_w, m.forecast_d, m.forecast_l
FROM matches_w m JOIN season_ids s ON s.season_name = m.season_name AND s.league = m.league
