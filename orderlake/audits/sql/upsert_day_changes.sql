WITH sides AS (
    SELECT order_date, 'before' AS side FROM export_fact
    UNION ALL SELECT order_date, 'after' FROM merged_fact
    UNION ALL SELECT order_date, 'removed' FROM (SELECT * FROM export_fact EXCEPT SELECT * FROM merged_fact)
    UNION ALL SELECT order_date, 'added' FROM (SELECT * FROM merged_fact EXCEPT SELECT * FROM export_fact)
)
SELECT
    order_date,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'removed') AS rows_removed,
    count(*) FILTER (side = 'added') AS rows_added,
    count(*) FILTER (side = 'after') AS rows_after,
    CASE WHEN rows_before = 0 THEN 'create' WHEN rows_after = 0 THEN 'drop' ELSE 'rewrite' END AS action
FROM sides
GROUP BY order_date
HAVING rows_removed + rows_added > 0
