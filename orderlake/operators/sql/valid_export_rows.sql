SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status
FROM judged_orders
WHERE source = 'raw' AND failed = ''
