WITH cells AS (
    SELECT 'order_id' AS column_name, order_id AS text FROM raw_orders
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'product_id', product_id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'order_ts', order_ts FROM raw_orders
    UNION ALL SELECT 'qty', qty FROM raw_orders
    UNION ALL SELECT 'unit_price', unit_price FROM raw_orders
    UNION ALL SELECT 'status', status FROM raw_orders
), readable AS (
    SELECT
        unnest(['order_id', 'customer_id', 'product_id', 'order_ts', 'qty', 'unit_price', 'status']) AS name,
        unnest([NULL, NULL, NULL, count(order_ts_parsed), count(qty), count(unit_price), NULL])
            AS readable_rows
    FROM judged_orders
    WHERE source = 'raw'
)
SELECT
    name AS column_name,
    count(cells.column_name) AS total_rows,
    total_rows - count(text) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    coalesce(count(*) FILTER (text <> '') - readable_rows, 0) AS unreadable_rows,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INTEGER AS max_length
FROM readable LEFT JOIN cells ON cells.column_name = name
GROUP BY name, readable_rows
