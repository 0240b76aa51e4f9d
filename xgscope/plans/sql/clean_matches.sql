-- uses: warehouse
SELECT match_id, home_team_id, home_team_name, home_team_short, away_team_id, away_team_name, away_team_short,
  home_goals, away_goals, home_xg, away_xg, forecast_w, forecast_d, forecast_l, match_ts AS match_date,
  season_name, league, fetched_at
FROM match_vals
