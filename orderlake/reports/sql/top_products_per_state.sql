SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY round(sum(revenue), 4) DESC, product_id))::INTEGER
        AS position,
    product_id,
    sum(revenue) AS rev,
    count(*) AS order_count
FROM export_fact JOIN dim_customers USING (customer_id)
GROUP BY state, product_id
QUALIFY position <= 10
