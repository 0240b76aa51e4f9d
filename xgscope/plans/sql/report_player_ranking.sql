-- uses: warehouse, player_finishing
SELECT season_rank AS rank, full_name, team_name, position, shots, goals, xg, xg_delta, finishing_ratio
FROM v2 WHERE season_name = '2023/24' AND season_rank <= 15 ORDER BY rank, full_name, team_name
