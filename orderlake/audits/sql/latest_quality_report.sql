SELECT total_raw, total_valid, total_invalid, run_ts FROM quality_trend ORDER BY run_no DESC LIMIT 1
