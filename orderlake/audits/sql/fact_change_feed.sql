SELECT
    changed.* EXCLUDE (order_ts_parsed, year, month, day),
    CASE WHEN former.qty IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    former.customer_id AS old_customer_id,
    former.product_id AS old_product_id,
    former.status AS old_status,
    former.order_date AS old_order_date,
    former.revenue AS old_revenue
FROM (SELECT * FROM merged_fact EXCEPT SELECT * FROM export_fact) AS changed
LEFT JOIN export_fact AS former ON former.order_id IS NOT DISTINCT FROM changed.order_id
