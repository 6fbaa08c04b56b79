-- The date that each distinct order_ts opens with, if it has one.
SELECT DISTINCT order_ts, TRY_CAST(order_ts[:10] AS DATE) AS report_date
FROM judged_orders
WHERE regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_ts NOT LIKE '0000%'
