-- JSON lines with their typed order columns.
WITH fields AS (
    SELECT
        *,
        document IS NOT NULL AS well_formed,
        json_extract_string(
            document,
            ['order_id', 'customer_id', 'product_id', 'order_ts', 'qty', 'unit_price', 'status']
        ) AS field
    FROM json_object_lines
)
SELECT
    file_name, line_no, line_text,
    field[1] AS order_id,
    CASE WHEN regexp_full_match(field[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(field[2] AS BIGINT) END
        AS customer_id,
    CASE WHEN regexp_full_match(field[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(field[3] AS BIGINT) END
        AS product_id,
    field[4] AS order_ts,
    CASE WHEN regexp_full_match(field[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(field[5] AS INTEGER) END
        AS qty,
    CASE WHEN regexp_full_match(field[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(field[6] AS DOUBLE))
         THEN TRY_CAST(field[6] AS DOUBLE) END AS unit_price,
    field[7] AS status,
    NOT well_formed AS malformed
FROM fields
