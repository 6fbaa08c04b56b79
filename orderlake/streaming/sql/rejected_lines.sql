SELECT
    file_name, line_no, line_text,
    CASE WHEN malformed THEN 'malformed' ELSE concat_ws(
        ',',
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN coalesce(order_ts, '') = '' THEN 'order_ts' END,
        CASE WHEN coalesce(qty, 0) <= 0 THEN 'qty' END
    ) END AS reject_reason
FROM json_order_lines
WHERE reject_reason <> ''
