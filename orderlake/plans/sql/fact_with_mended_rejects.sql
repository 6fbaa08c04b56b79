WITH pairs AS (
    SELECT order_id, min(customer_id) AS customer_id, min(product_id) AS product_id
    FROM judged_orders
    WHERE failed = ''
    GROUP BY order_id HAVING count(DISTINCT (customer_id, product_id)) = 1
), mended AS (
    SELECT reject.* EXCLUDE (source, landed_at, failed)
        REPLACE (pairs.customer_id AS customer_id, pairs.product_id AS product_id)
    FROM judged_orders AS reject JOIN pairs ON pairs.order_id = reject.order_id
    WHERE failed IN ('customer_id', 'product_id', 'customer_id,product_id')
      AND coalesce(reject.customer_id = pairs.customer_id, true)
      AND coalesce(reject.product_id = pairs.product_id, true)
)
SELECT *
FROM (SELECT *, false AS replaced FROM merged_fact UNION ALL SELECT *, true FROM mended)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts_parsed DESC, customer_id DESC, product_id DESC, qty DESC, unit_price DESC,
             status DESC, order_ts DESC, replaced
) = 1
