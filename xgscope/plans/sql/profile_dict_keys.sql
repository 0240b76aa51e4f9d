-- Keys per dict column of the match feed, and the count of NULL or unparseable texts.
WITH texts AS (
  SELECT 'h' AS "column", h AS text FROM match_feed
  UNION ALL SELECT 'a', a FROM match_feed
  UNION ALL SELECT 'goals', goals FROM match_feed
  UNION ALL SELECT 'xG', xG FROM match_feed
  UNION ALL SELECT 'forecast', forecast FROM match_feed
),
checked AS (
  SELECT "column", text, coalesce(regexp_full_match(text, '\{\s*(((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?))(\s*,\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*:\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|None|True|False|[-+]?[0-9.]+([eE][-+]?[0-9]+)?)))*\s*,?)?\s*\}'), false) AS ok FROM texts
),
keys AS (
  SELECT "column", list_distinct(regexp_extract_all(text, '[{,]\s*''([^'']*)''\s*:', 1)) AS ks FROM checked WHERE ok
)
SELECT "column", key, count(*) AS rows FROM (SELECT "column", unnest(ks) AS key FROM keys) GROUP BY 1, 2
UNION ALL
SELECT "column", CAST(NULL AS VARCHAR) AS key, count(*) FILTER (WHERE NOT ok) AS rows FROM checked GROUP BY 1
