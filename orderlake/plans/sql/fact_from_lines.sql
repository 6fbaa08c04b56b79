WITH timed AS (
    SELECT
        * EXCLUDE (file_name, malformed),
        CASE WHEN strftime(try_strptime(order_ts, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = order_ts
              AND order_ts NOT LIKE '0000%'
             THEN try_strptime(order_ts, '%Y-%m-%dT%H:%M:%SZ') END AS order_ts_parsed
    FROM (SELECT * FROM csv_orders UNION ALL BY NAME SELECT * FROM json_orders)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_ts <> '' AND qty > 0
)
SELECT
    *,
    order_ts_parsed::DATE AS order_date,
    qty * unit_price AS revenue,
    year(order_ts_parsed)::INTEGER AS year,
    month(order_ts_parsed)::INTEGER AS month,
    day(order_ts_parsed)::INTEGER AS day
FROM timed
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts_parsed DESC, customer_id DESC, product_id DESC, qty DESC, unit_price DESC,
             status DESC, order_ts DESC
) = 1
