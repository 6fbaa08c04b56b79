WITH orphans AS (
    SELECT 'customer' AS dimension, customer_id AS missing_id, revenue, order_date
    FROM merged_fact ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, revenue, order_date
    FROM merged_fact ANTI JOIN raw_products USING (product_id)
)
SELECT
    dimension, missing_id,
    count(*) AS order_count, sum(revenue) AS revenue,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM orphans
GROUP BY dimension, missing_id
