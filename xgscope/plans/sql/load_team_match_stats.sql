-- uses: warehouse
SELECT 2 * match_id + CASE WHEN h_a = 'a' THEN 1 ELSE 0 END AS stat_id, match_id, team_id, h_a,
  xg_for,
  CAST(round_even(TRY_CAST(json_extract(entry, '$.xGA') AS DOUBLE) * 10000, 0) / 10000 AS DECIMAL(6,4)) AS xg_against,
  CAST(round_even(TRY_CAST(json_extract(entry, '$.npxG') AS DOUBLE) * 10000, 0) / 10000 AS DECIMAL(6,4)) AS npxg_for,
  CAST(round_even(TRY_CAST(json_extract(entry, '$.npxGA') AS DOUBLE) * 10000, 0) / 10000 AS DECIMAL(6,4)) AS npxg_against,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda.att') AS INTEGER), 0) AS ppda_att, coalesce(TRY_CAST(json_extract(entry, '$.ppda.def') AS INTEGER), 0) AS ppda_def,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda_allowed.att') AS INTEGER), 0) AS ppda_allowed_att,
  coalesce(TRY_CAST(json_extract(entry, '$.ppda_allowed.def') AS INTEGER), 0) AS ppda_allowed_def,
  TRY_CAST(json_extract(entry, '$.deep') AS INTEGER) AS deep, TRY_CAST(json_extract(entry, '$.deep_allowed') AS INTEGER) AS deep_allowed,
  CAST(round_even(TRY_CAST(json_extract(entry, '$.xpts') AS DOUBLE) * 10000, 0) / 10000 AS DECIMAL(5,4)) AS xpts, json_extract_string(entry, '$.result') AS result,
  TRY_CAST(json_extract(entry, '$.scored') AS INTEGER) AS scored, TRY_CAST(json_extract(entry, '$.missed') AS INTEGER) AS missed
FROM stats_w
