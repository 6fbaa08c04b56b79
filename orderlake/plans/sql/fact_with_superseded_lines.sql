SELECT fact.*, versions.lines - 1 AS superseded_rows
FROM fact_from_lines AS fact
JOIN (
    SELECT order_id, count(*) AS lines
    FROM (SELECT * FROM csv_orders UNION ALL BY NAME SELECT * FROM json_orders)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_ts <> '' AND qty > 0
    GROUP BY order_id
) AS versions ON versions.order_id IS NOT DISTINCT FROM fact.order_id
