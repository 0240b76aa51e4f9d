-- Team-history entries of valid payloads, flattened and cleaned.
WITH h AS (
  SELECT e.key AS team_name, p.season, p.league, p.fetched_at, x.value AS entry
  FROM team_payloads p, json_each(p.payload) e, json_each(json_extract(e.value, '$.history')) x
  WHERE json_valid(p.payload)
)
SELECT team_name, season,
  CASE WHEN regexp_full_match(season, '[0-9]{4}')
       THEN season || '/' || lpad(CAST((CAST(season AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') END AS season_name,
  league, fetched_at, json_extract_string(entry, '$.h_a') AS h_a,
  CASE WHEN regexp_full_match(json_extract_string(entry, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN TRY_CAST(json_extract_string(entry, '$.date') AS TIMESTAMP) END AS match_date,
  round_even(TRY_CAST(json_extract(entry, '$.xG') AS DOUBLE) * 10000, 0) / 10000 AS xG, round_even(TRY_CAST(json_extract(entry, '$.xGA') AS DOUBLE) * 10000, 0) / 10000 AS xGA, round_even(TRY_CAST(json_extract(entry, '$.npxG') AS DOUBLE) * 10000, 0) / 10000 AS npxG, round_even(TRY_CAST(json_extract(entry, '$.npxGA') AS DOUBLE) * 10000, 0) / 10000 AS npxGA, round_even(TRY_CAST(json_extract(entry, '$.npxGD') AS DOUBLE) * 10000, 0) / 10000 AS npxGD,
  round_even(TRY_CAST(json_extract(entry, '$.xpts') AS DOUBLE) * 10000, 0) / 10000 AS xpts,
  TRY_CAST(json_extract(entry, '$.deep') AS INTEGER) AS deep, TRY_CAST(json_extract(entry, '$.deep_allowed') AS INTEGER) AS deep_allowed, TRY_CAST(json_extract(entry, '$.scored') AS INTEGER) AS scored,
  TRY_CAST(json_extract(entry, '$.missed') AS INTEGER) AS missed, TRY_CAST(json_extract(entry, '$.wins') AS INTEGER) AS wins, TRY_CAST(json_extract(entry, '$.draws') AS INTEGER) AS draws,
  TRY_CAST(json_extract(entry, '$.loses') AS INTEGER) AS loses, TRY_CAST(json_extract(entry, '$.pts') AS INTEGER) AS pts, json_extract_string(entry, '$.result') AS result,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda.att') AS INTEGER), 0) AS ppda_att, coalesce(TRY_CAST(json_extract(entry, '$.ppda.def') AS INTEGER), 0) AS ppda_def,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda_allowed.att') AS INTEGER), 0) AS ppda_allowed_att,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda_allowed.def') AS INTEGER), 0) AS ppda_allowed_def
FROM h
