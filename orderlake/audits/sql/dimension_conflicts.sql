SELECT
    'customer' AS dimension,
    customer_id AS member_id,
    count(*) AS row_count,
    count(DISTINCT [name, email, city, state, created_at]) AS distinct_rows,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT [email]) > 1 THEN 'email' END,
        CASE WHEN count(DISTINCT [city]) > 1 THEN 'city' END,
        CASE WHEN count(DISTINCT [state]) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END
    ) AS differing_columns
FROM raw_customers
GROUP BY customer_id
HAVING distinct_rows > 1
UNION ALL
SELECT
    'product',
    product_id,
    count(*),
    count(DISTINCT (category, price)) AS distinct_rows,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END
    )
FROM raw_products
GROUP BY product_id
HAVING distinct_rows > 1
