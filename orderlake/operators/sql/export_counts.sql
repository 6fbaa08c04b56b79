SELECT
    count(*) AS total_raw,
    count(*) FILTER (age_in_source = 1) AS total_valid,
    total_raw - total_valid AS total_invalid
FROM ranked_orders
WHERE source = 'raw'
