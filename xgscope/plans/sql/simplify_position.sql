-- Each raw position with its primary role and row count.
SELECT position AS position_raw, CASE WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'GK') THEN 'GK'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'D') THEN 'DF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'M') THEN 'MF'
       WHEN starts_with(upper(trim(position, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'F') THEN 'FW'
       ELSE 'Unknown' END AS position, count(*) AS rows
FROM player_feed GROUP BY position
