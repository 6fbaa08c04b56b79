SELECT *
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY name DESC, email DESC, city DESC, state DESC, created_at DESC
) = 1
