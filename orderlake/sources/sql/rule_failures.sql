SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status,
       order_ts_parsed, order_date, revenue, year, month, day, failed AS reject_reason
FROM judged_orders
WHERE failed <> ''
