SELECT
    CASE WHEN strftime(try_strptime(file_name, 'orders_%Y%m%d_%H%M%S.json'), 'orders_%Y%m%d_%H%M%S.json')
              = file_name
         THEN try_strptime(file_name, 'orders_%Y%m%d_%H%M%S.json')::DATE END AS landing_date,
    count(DISTINCT file_name) AS source_files,
    count(*) AS row_count,
    count(*) FILTER (malformed) AS malformed_rows,
    sum(qty * unit_price) AS revenue
FROM json_orders
GROUP BY landing_date
