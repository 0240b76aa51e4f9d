-- uses: warehouse, player_finishing
SELECT season_name, season_rank AS rank, full_name, team_name, position, shots, goals, xg, xg_delta, finishing_ratio
FROM v2 WHERE season_rank <= 10 ORDER BY season_name, rank, full_name, team_name
