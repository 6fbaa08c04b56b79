-- The export's fact against the merged one, compared row by row.
SELECT
    order_date,
    sum(stored)::BIGINT AS stored_rows,
    sum(expected)::BIGINT AS expected_rows,
    bool_and(stored = expected) AS intact
FROM (
    SELECT * EXCLUDE (side), count_if(side = 'stored') AS stored, count_if(side = 'expected') AS expected
    FROM (
        SELECT *, 'stored' AS side FROM export_fact
        UNION ALL
        SELECT *, 'expected' AS side FROM merged_fact
    )
    GROUP BY ALL
)
GROUP BY order_date
