SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status
FROM order_increments
