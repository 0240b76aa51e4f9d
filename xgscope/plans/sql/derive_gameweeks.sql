-- uses: warehouse
sides AS (SELECT league, season_name, home_team_id AS t FROM matches_w UNION SELECT league, season_name, away_team_id FROM matches_w),
size AS (SELECT league, season_name, greatest(1, count(*) // 2) AS n FROM sides GROUP BY ALL)
SELECT match_id, m.league, m.season_name, match_ts AS match_date,
  CASE WHEN match_ts IS NOT NULL THEN CAST((count(match_ts) OVER (
    PARTITION BY m.league, m.season_name ORDER BY match_ts NULLS LAST, match_id) + n - 1) // n AS INTEGER) END AS gw
FROM matches_w m JOIN size s ON s.league = m.league AND s.season_name = m.season_name
