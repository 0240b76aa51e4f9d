-- uses: warehouse
SELECT shot_id, match_id, player_id, team_id, xg_value, is_goal, result, situation, body_part, minute, x_coord, y_coord,
  player_assisted, last_action
FROM shots_w
