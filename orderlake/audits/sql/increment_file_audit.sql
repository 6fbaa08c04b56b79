SELECT
    landed_at,
    count(*) AS row_count,
    count(*) FILTER (contains(failed, 'customer_id')) AS bad_customer_id,
    count(*) FILTER (contains(failed, 'product_id')) AS bad_product_id,
    count(*) FILTER (contains(failed, 'order_ts')) AS bad_order_ts,
    count(*) FILTER (contains(failed, 'qty')) AS bad_qty,
    count(*) FILTER (failed = '') AS valid_rows,
    count(*) FILTER (failed = '' AND order_ts_parsed IS NULL) AS undated_rows,
    (epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (ORDER BY landed_at))) // 1000000 AS gap_seconds
FROM judged_orders
WHERE source = 'incremental'
GROUP BY landed_at
