SELECT
    date_trunc('hour', order_ts_parsed) AS hour_start,
    count(*) AS row_count,
    sum(qty)::BIGINT AS units,
    sum(revenue) AS revenue
FROM judged_orders
WHERE source = 'incremental' AND failed = '' AND order_ts_parsed IS NOT NULL
GROUP BY hour_start
