WITH delays AS (
    SELECT
        landed_at::DATE AS landing_date,
        floor((epoch_us(landed_at) - epoch_us(order_ts_parsed)) / 1e6)::BIGINT AS delay,
        CASE WHEN delay IS NULL THEN 'undated'
             WHEN delay < 0 THEN 'early'
             WHEN delay <= 3600 THEN 'within_hour'
             WHEN delay <= 86400 THEN 'within_day'
             WHEN delay <= 604800 THEN 'within_week'
             ELSE 'older' END AS lateness
    FROM judged_orders
    WHERE source = 'incremental'
)
SELECT
    landing_date,
    lateness,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY landing_date) AS day_share,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY landing_date, lateness
