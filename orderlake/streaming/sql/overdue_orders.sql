SELECT order_id, customer_id, order_ts_parsed AS pending_since, revenue
FROM ranked_orders
WHERE source = 'incremental'
  AND age_in_source = 1
  AND order_id IS NOT NULL
  AND upper(trim(status, ' ')) = 'PENDING'
  AND order_ts_parsed + INTERVAL 24 HOUR < (SELECT max(landed_at) FROM judged_orders)
