SELECT *
FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category DESC, price DESC) = 1
