WITH newest_of_purchase AS (
    SELECT order_id, age, revenue, count(*) OVER purchase AS versions
    FROM ranked_orders
    WHERE failed = ''
    WINDOW purchase AS (PARTITION BY order_id, customer_id, product_id)
    QUALIFY age = min(age) OVER purchase
)
SELECT
    order_id,
    sum(versions)::BIGINT AS valid_rows,
    count(*) AS purchases,
    sum(revenue) FILTER (age = 1) AS kept_revenue,
    coalesce(sum(revenue) FILTER (age > 1), 0) AS lost_revenue
FROM newest_of_purchase
GROUP BY order_id
HAVING purchases > 1
