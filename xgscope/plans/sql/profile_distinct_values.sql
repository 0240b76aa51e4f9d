-- Distinct categorical values, NULL included.
SELECT DISTINCT 'shots' AS dataset, 'result' AS "column", result AS value FROM shot_feed
UNION SELECT DISTINCT 'shots', 'situation', situation FROM shot_feed
UNION SELECT DISTINCT 'shots', 'shotType', shotType FROM shot_feed
UNION SELECT DISTINCT 'shots', 'h_a', h_a FROM shot_feed
UNION SELECT DISTINCT 'players', 'position', position FROM player_feed
