-- uses: warehouse, shot_situations
SELECT situation, body_part, season_name, shots, goals, avg_xg_per_shot, actual_conv_rate, verdict FROM v4
