WITH neighbours AS (
    SELECT
        product_id,
        lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_ts_parsed, order_id NULLS FIRST)
            AS next_product_id
    FROM export_fact
    WHERE order_date IS NOT NULL
)
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id))::INTEGER
        AS position,
    next_product_id,
    count(*) AS steps,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS step_share
FROM neighbours
WHERE product_id <> next_product_id
GROUP BY product_id, next_product_id
QUALIFY position <= 5
