-- uses: warehouse, match_shadow
SELECT match_id, home_team, away_team, match_date, home_goals, away_goals, home_xg, away_xg, verdict FROM v3
WHERE season_name = '2023/24' AND verdict IN ('home_lucky_win', 'away_lucky_win') ORDER BY match_date, match_id
