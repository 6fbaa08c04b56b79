SELECT
    order_id, customer_id, order_ts_parsed, revenue,
    row_number() OVER so_far AS order_no,
    coalesce(sum(revenue) OVER so_far, 0) AS running_value,
    date_diff('second', lag(order_ts_parsed) OVER so_far, order_ts_parsed) AS seconds_since_previous
FROM export_fact
WHERE order_ts_parsed IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_ts_parsed, order_id NULLS FIRST)
