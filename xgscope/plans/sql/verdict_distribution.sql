-- uses: warehouse, match_shadow
c AS (SELECT verdict, count(*) AS matches FROM v3 GROUP BY verdict),
t AS (SELECT sum(matches) AS total FROM c)
SELECT verdict, matches, ((2 * matches * 100 * 10 + total) // (2 * total)) / 10 AS pct
FROM c, t ORDER BY matches DESC, verdict
