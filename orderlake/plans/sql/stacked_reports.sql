SELECT 'daily_revenue' AS report, (row_number() OVER (ORDER BY order_date))::INTEGER AS position,
       order_date::VARCHAR AS group_key, daily_revenue AS revenue
FROM curated_daily_revenue
UNION ALL
SELECT 'top_products', (row_number() OVER (ORDER BY round(sum(revenue), 4) DESC, product_id))::INTEGER AS place,
       product_id::VARCHAR, sum(revenue)
FROM merged_fact GROUP BY product_id QUALIFY place <= 10
UNION ALL
SELECT 'customer_ltv', (row_number() OVER (ORDER BY round(sum(revenue), 4) DESC, customer_id))::INTEGER AS place,
       customer_id::VARCHAR, sum(revenue)
FROM merged_fact GROUP BY customer_id QUALIFY place <= 20
UNION ALL
SELECT 'region_performance', (row_number() OVER (ORDER BY round(sum(revenue), 4) DESC, state))::INTEGER,
       state, sum(revenue)
FROM merged_fact JOIN dim_customers USING (customer_id) GROUP BY state
