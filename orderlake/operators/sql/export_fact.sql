-- The newest valid version of each exported order.
SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status,
       order_ts_parsed, order_date, revenue, year, month, day
FROM ranked_orders
WHERE source = 'raw' AND age_in_source = 1
