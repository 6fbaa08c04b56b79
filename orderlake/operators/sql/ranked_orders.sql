-- The age of each valid version, 1 being the newest: over both sources, and within its own.
SELECT
    *,
    CASE WHEN failed = '' THEN row_number() OVER (PARTITION BY order_id, failed, source ORDER BY age) END
        AS age_in_source
FROM (
    SELECT
        *,
        CASE WHEN failed = '' THEN row_number() OVER (
            PARTITION BY order_id, failed
            ORDER BY order_ts_parsed DESC, customer_id DESC, product_id DESC, qty DESC,
                     unit_price DESC, status DESC, order_ts DESC,
                     source = 'raw' DESC
        ) END AS age
    FROM judged_orders
)
