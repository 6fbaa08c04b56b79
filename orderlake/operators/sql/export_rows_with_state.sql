SELECT orders.*, customers.state
FROM typed_export AS orders
JOIN dim_customers AS customers USING (customer_id)
