SELECT
    member.key AS field_name,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'decimal'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file,
    max(file_name) AS last_file,
    member.key IN ('order_id', 'customer_id', 'product_id', 'order_ts', 'qty', 'unit_price', 'status')
        AS declared
FROM json_object_lines, json_each(document) AS member
GROUP BY ALL
