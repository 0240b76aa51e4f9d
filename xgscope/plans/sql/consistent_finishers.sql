-- uses: warehouse, player_finishing
ps AS (
  SELECT player_id, season_name, sum(n) AS n, sum(u) AS u, sum(g) AS g FROM pts GROUP BY player_id, season_name
),
d AS (
  SELECT player_id, season_name,
    sign(g * 10000 - u) * ((2 * abs(g * 10000 - u) * 100 + 10000) // 20000) AS cents
  FROM ps WHERE n >= 20
),
pp AS (
  SELECT player_id, count(*) AS seasons_played, sum(cents) AS total_cents,
    string_agg(season_name || ': ' || CASE WHEN cents < 0 THEN '-' ELSE '' END
               || CAST(abs(cents) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(cents) % 100 AS VARCHAR), 2, '0'),
               ' | ' ORDER BY season_name) AS season_breakdown
  FROM d GROUP BY player_id
)
SELECT p.full_name, pp.seasons_played, pp.total_cents / 100 AS total_xg_delta,
  sign(pp.total_cents) * ((2 * abs(pp.total_cents) + 3) // 6) / 100 AS avg_xg_delta_per_season,
  pp.season_breakdown
FROM pp JOIN players_w p ON p.player_id = pp.player_id
WHERE pp.seasons_played = 3 AND pp.total_cents > 0
ORDER BY total_xg_delta DESC, p.full_name, p.player_id LIMIT 10
