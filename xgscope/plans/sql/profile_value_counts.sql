-- Frequencies of non-NULL categorical values.
SELECT 'matches' AS dataset, 'season' AS "column", season AS value, count(*) AS rows FROM match_feed WHERE season IS NOT NULL GROUP BY season
UNION ALL SELECT 'matches', 'isResult', lower(CAST(isResult AS VARCHAR)), count(*) FROM match_feed WHERE isResult IS NOT NULL GROUP BY isResult
UNION ALL SELECT 'shots', 'result', result, count(*) FROM shot_feed WHERE result IS NOT NULL GROUP BY result
UNION ALL SELECT 'shots', 'h_a', h_a, count(*) FROM shot_feed WHERE h_a IS NOT NULL GROUP BY h_a
UNION ALL SELECT 'shots', 'is_goal', lower(CAST(coalesce(result = 'Goal', false) AS VARCHAR)), count(*) FROM shot_feed
  WHERE result IS DISTINCT FROM 'OwnGoal' GROUP BY 3
UNION ALL SELECT 'players', 'position', CASE WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'GK') THEN 'GK'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'D') THEN 'DF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'M') THEN 'MF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'F') THEN 'FW'
       ELSE 'Unknown' END, count(*) FROM player_feed GROUP BY 3
