-- uses: warehouse
SELECT 'seasons' AS "table", CAST(count(*) AS BIGINT) AS rows FROM seasons_w
UNION ALL SELECT 'teams', count(*) FROM teams_w
UNION ALL SELECT 'players', count(*) FROM players_w
UNION ALL SELECT 'matches', count(*) FROM matches_w
UNION ALL SELECT 'shots', count(*) FROM shots_w
UNION ALL SELECT 'team_match_stats', count(*) FROM stats_w
