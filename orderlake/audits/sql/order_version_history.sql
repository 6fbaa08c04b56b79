WITH versions AS (
    SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status, order_ts_parsed,
           min(age) AS age
    FROM ranked_orders
    WHERE failed = ''
    GROUP BY ALL
)
SELECT
    * EXCLUDE (order_ts_parsed, age),
    row_number() OVER oldest_first AS version_no,
    order_ts_parsed AS valid_from,
    lead(order_ts_parsed) OVER oldest_first AS valid_to,
    age = 1 AS is_current
FROM versions
WINDOW oldest_first AS (PARTITION BY order_id ORDER BY age DESC)
