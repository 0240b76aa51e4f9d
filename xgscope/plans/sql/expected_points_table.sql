-- uses: warehouse
g AS (
  SELECT m.league, m.season_name, s.team_id, count(*) AS played,
    3 * count(*) FILTER (entry->>'$.result' = 'w') + count(*) FILTER (entry->>'$.result' = 'd') AS points,
    coalesce(sum(TRY_CAST(entry->>'$.scored' AS INTEGER)), 0) AS scored, coalesce(sum(TRY_CAST(entry->>'$.missed' AS INTEGER)), 0) AS missed,
    coalesce(sum(CAST(round_even(TRY_CAST(entry->>'$.xpts' AS DOUBLE) * 10000, 0) / 10000 AS DECIMAL(20,4))), 0) AS xpts
  FROM stats_w s JOIN matches_w m ON m.match_id = s.match_id GROUP BY ALL
)
SELECT g.league, season_name, g.team_id, team_name, played, points, scored, missed, xpts, points - xpts AS points_delta,
  rank() OVER (PARTITION BY g.league, season_name ORDER BY points DESC) AS points_rank,
  rank() OVER (PARTITION BY g.league, season_name ORDER BY xpts DESC) AS xpts_rank
FROM g JOIN teams_w t ON t.team_id = g.team_id
