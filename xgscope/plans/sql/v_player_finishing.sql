-- uses: warehouse, player_finishing
SELECT * FROM v2
