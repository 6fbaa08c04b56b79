-- CSV lines as typed orders; a line without exactly seven proper fields is malformed.
WITH matched AS (
    SELECT
        file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM order_csv_lines
    WHERE trim(line_text, ' ') <> ''
      AND regexp_replace(line_text, '^\x{FEFF}', '')
          <> 'order_id,customer_id,product_id,order_ts,qty,unit_price,status'
), fields AS (
    SELECT
        file_name,
        well_formed,
        CASE WHEN well_formed THEN [
            nullif(CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
            FOR text IN written
        ] END AS field
    FROM matched
)
SELECT
    file_name,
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
