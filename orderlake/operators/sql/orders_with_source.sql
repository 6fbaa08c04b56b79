SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status, source
FROM judged_orders
