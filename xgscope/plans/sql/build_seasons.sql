-- Season dimension from the calendar.
SELECT CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name, league, min(country) AS country, min(start_date) AS start_date,
  max(end_date) AS end_date
FROM season_calendar GROUP BY 1, 2
