SELECT
    source,
    CASE WHEN age = 1 THEN 'kept' WHEN age > 1 THEN 'superseded' ELSE 'invalid' END AS outcome,
    count(*) AS row_count,
    sum(revenue) AS revenue
FROM ranked_orders
GROUP BY ALL
