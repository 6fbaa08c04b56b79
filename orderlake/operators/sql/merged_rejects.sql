SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status,
       order_ts_parsed, order_date, revenue, year, month, day,
       coalesce(nullif(failed, ''), 'duplicate') AS reject_reason
FROM ranked_orders
WHERE age IS DISTINCT FROM 1
