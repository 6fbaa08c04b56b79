SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status,
       order_ts_parsed, order_date, revenue, year, month, day
FROM ranked_orders
WHERE failed = '' AND (source = 'raw' OR landed_at <= TIMESTAMP '2024-04-09 12:00:00')
QUALIFY age = min(age) OVER (PARTITION BY order_id)
