-- Player rows naming more than one club.
SELECT player_name, team_title, position FROM player_feed WHERE strpos(team_title, ',') > 0
