SELECT
    customer_id,
    count(*) AS order_count,
    sum(revenue) AS lifetime_value,
    max(order_ts_parsed) AS last_order_ts
FROM merged_fact
GROUP BY customer_id
