SELECT 'curated_orders' AS table_name, year, month, day, count(*) AS row_count
FROM export_fact
GROUP BY year, month, day
UNION ALL SELECT 'raw_orders', NULL, NULL, NULL, count(*) FROM raw_orders
UNION ALL SELECT 'raw_customers', NULL, NULL, NULL, count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', NULL, NULL, NULL, count(*) FROM raw_products
UNION ALL SELECT 'dim_customers', NULL, NULL, NULL, count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', NULL, NULL, NULL, count(*) FROM dim_products
