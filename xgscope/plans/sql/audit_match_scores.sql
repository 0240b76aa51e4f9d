-- Whether each match's delivered shots account for its reported score.
WITH m AS (
  SELECT id, arg_max(isResult, fetched_at) AS is_result, arg_max(goals, fetched_at) AS goals FROM match_feed GROUP BY id
),
g AS (
  SELECT id, is_result, goals LIKE '{%}' AS whole, regexp_extract(goals, '''h'':\s*''?(\w+)', 1) AS h, regexp_extract(goals, '''a'':\s*''?(\w+)', 1) AS a
  FROM m
),
r AS (
  SELECT id, is_result, CASE WHEN whole THEN TRY_CAST(h AS INTEGER) + TRY_CAST(a AS INTEGER) ELSE 0 END AS reported FROM g
),
s AS (SELECT id, arg_max(match_id, fetched_at) AS match_id, arg_max(coalesce(result, ''), fetched_at) AS result FROM shot_feed GROUP BY id),
c AS (
  SELECT match_id, count(*) FILTER (result <> 'OwnGoal') AS shots, count(*) FILTER (result = 'Goal') AS shot_goals,
    count(*) FILTER (result = 'OwnGoal') AS own_goals
  FROM s GROUP BY match_id
)
SELECT coalesce(r.id, c.match_id) AS match_id, is_result, reported AS reported_goals, coalesce(shots, 0) AS shots,
  coalesce(shot_goals, 0) AS shot_goals, coalesce(own_goals, 0) AS own_goals,
  CASE WHEN r.id IS NULL THEN 'no_match' WHEN NOT is_result AND c.match_id IS NOT NULL THEN 'unplayed_with_shots'
       WHEN NOT is_result THEN 'unplayed' WHEN c.match_id IS NULL THEN 'no_shots'
       WHEN reported IS DISTINCT FROM shot_goals + own_goals THEN 'score_differs' ELSE 'ok' END AS status
FROM r FULL JOIN c ON c.match_id = r.id
