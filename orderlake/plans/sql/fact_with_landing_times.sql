-- The fact of the increments alone. Among otherwise equal rows, the last to land is kept.
SELECT * EXCLUDE (source, failed)
FROM judged_orders
WHERE source = 'incremental' AND failed = ''
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts_parsed DESC, customer_id DESC, product_id DESC, qty DESC, unit_price DESC,
             status DESC, order_ts DESC, landed_at DESC
) = 1
