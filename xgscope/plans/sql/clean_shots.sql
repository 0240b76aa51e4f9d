-- Processed shots: own goals dropped, text tokens for missing values nulled, floats rounded half-even.
SELECT id AS shot_id, match_id, player_id, CASE WHEN player IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE player END AS player, CASE WHEN h_team IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE h_team END AS home_team_name, CASE WHEN a_team IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE a_team END AS away_team_name,
  CASE WHEN h_a IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE h_a END AS h_a, round_even(xG * 10000, 0) / 10000 AS xg_value, coalesce(result = 'Goal', false) AS is_goal,
  CASE WHEN result IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE result END AS result, CASE WHEN situation IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE situation END AS situation, CASE WHEN shotType IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE shotType END AS body_part, minute,
  round_even(X * 10000, 0) / 10000 AS x_coord, round_even(Y * 10000, 0) / 10000 AS y_coord, h_goals, a_goals,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN TRY_CAST(date AS TIMESTAMP) END AS match_date,
  CASE WHEN season IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE season END AS season, CASE WHEN regexp_full_match(CASE WHEN season IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE season END, '[0-9]{4}') THEN CASE WHEN season IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE season END || '/' || lpad(CAST((CAST(CASE WHEN season IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE season END AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name,
  CASE WHEN player_assisted IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE player_assisted END AS player_assisted, CASE WHEN lastAction IN ('', 'None', 'NA', 'null', 'nan') THEN NULL ELSE lastAction END AS last_action, fetched_at
FROM shot_feed WHERE result IS DISTINCT FROM 'OwnGoal'
