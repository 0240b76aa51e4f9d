-- Smallest and largest xG per dataset, rounded half-even to four places.
SELECT 'shots' AS dataset, round_even(min(xG) * 10000, 0) / 10000 AS min_xg, round_even(max(xG) * 10000, 0) / 10000 AS max_xg FROM shot_feed
UNION ALL
SELECT 'players', round_even(min(xG) * 10000, 0) / 10000, round_even(max(xG) * 10000, 0) / 10000 FROM player_feed
