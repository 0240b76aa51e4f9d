-- Each raw team text with the club after its last comma.
SELECT team_title, trim(CASE WHEN strpos(team_title, ',') > 0 THEN regexp_extract(team_title, ',([^,]*)$', 1) ELSE team_title END, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS team_name,
  count(*) AS rows
FROM player_feed GROUP BY team_title
