SELECT
    order_id, fact.customer_id, fact.product_id, order_date, qty, unit_price, status, revenue,
    name AS customer_name, city, state, category, price AS list_price,
    customers.customer_id IS NOT NULL AS known_customer,
    products.product_id IS NOT NULL AS known_product
FROM export_fact AS fact
LEFT JOIN dim_customers AS customers ON customers.customer_id = fact.customer_id
LEFT JOIN dim_products AS products ON products.product_id = fact.product_id
