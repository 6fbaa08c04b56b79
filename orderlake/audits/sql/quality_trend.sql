SELECT
    row_number() OVER runs AS run_no,
    make_timestamp(epoch_us(run_ts)) AS run_ts,
    total_raw, total_valid, total_invalid,
    total_invalid / nullif(total_raw, 0) AS reject_rate,
    total_raw - total_valid - total_invalid AS unaccounted,
    total_valid - lag(total_valid) OVER runs AS valid_change,
    coalesce(valid_change < 0, false) AS shrank
FROM (SELECT DISTINCT * FROM quality_reports)
WINDOW runs AS (ORDER BY run_ts, total_raw, total_valid, total_invalid)
