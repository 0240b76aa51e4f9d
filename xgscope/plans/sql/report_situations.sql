-- uses: warehouse, shot_situations
SELECT situation, body_part, shots, goals, avg_xg_per_shot, actual_conv_rate,
  ((2 * goals * 100 * 100 + shots) // (2 * shots)) / 100 AS actual_conv_pct, verdict
FROM v4 WHERE season_name = '2023/24' ORDER BY avg_xg_per_shot DESC, situation, body_part
