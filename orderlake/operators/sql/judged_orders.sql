-- Every row of both order tables: typed, with the fact's columns and the rules it fails.
WITH untyped AS (
    SELECT *, 'raw' AS source, NULL::TIMESTAMP AS landed_at FROM raw_orders
    UNION ALL BY NAME
    SELECT * REPLACE (
        qty::VARCHAR AS qty,
        unit_price::VARCHAR AS unit_price,
        make_timestamp(epoch_us(landed_at)) AS landed_at
    ), 'incremental' AS source
    FROM order_increments
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(qty, ' *[+-]?[0-9]+ *') THEN TRY_CAST(qty AS INTEGER) END AS qty,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(unit_price AS DOUBLE))
             THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price
    ),
    CASE WHEN strftime(try_strptime(order_ts, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = order_ts
          AND order_ts NOT LIKE '0000%'
         THEN try_strptime(order_ts, '%Y-%m-%dT%H:%M:%SZ') END AS order_ts_parsed
    FROM untyped
)
SELECT
    order_id, customer_id, product_id, order_ts, qty, unit_price, status, order_ts_parsed,
    order_ts_parsed::DATE AS order_date,
    qty * unit_price AS revenue,
    year(order_ts_parsed)::INTEGER AS year,
    month(order_ts_parsed)::INTEGER AS month,
    day(order_ts_parsed)::INTEGER AS day,
    source,
    landed_at,
    concat_ws(
        ',',
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN coalesce(order_ts, '') = '' THEN 'order_ts' END,
        CASE WHEN coalesce(qty, 0) <= 0 THEN 'qty' END
    ) AS failed
FROM typed
