-- uses: warehouse, rolling_form
SELECT team_name, season_name, max(rolling_xg_r2) AS peak_rolling_xg, min(rolling_xg_r2) AS trough_rolling_xg,
  max(rolling_xg_r2) - min(rolling_xg_r2) AS xg_volatility
FROM v5 WHERE match_num >= 5 GROUP BY team_name, season_name
ORDER BY xg_volatility DESC, team_name, season_name LIMIT 15
