-- uses: warehouse, match_shadow
SELECT * FROM v3
