-- uses: warehouse, load_outcomes
SELECT tbl AS "table", CASE WHEN reason IS NULL THEN 'already_present' ELSE 'skipped' END AS outcome, reason,
  CAST(n AS BIGINT) AS rows
FROM outcomes WHERE n > 0
