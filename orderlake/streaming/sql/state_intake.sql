SELECT state, count(*) AS row_count, sum(qty * unit_price) AS rev
FROM typed_increments JOIN dim_customers USING (customer_id)
GROUP BY state
