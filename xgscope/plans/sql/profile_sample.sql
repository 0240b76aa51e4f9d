-- First three shot-feed rows by id, fetch time, then every other column.
SELECT * FROM shot_feed ORDER BY id, fetched_at, minute, result, X, Y, xG, player, player_id, situation, season,
  shotType, match_id, h_team, a_team, h_goals, a_goals, date, player_assisted, lastAction, h_a LIMIT 3
