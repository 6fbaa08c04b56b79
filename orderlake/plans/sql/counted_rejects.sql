WITH per_run AS (
    SELECT order_id, customer_id, product_id, order_ts, qty, unit_price, status, reject_reason, run,
           count(*) AS copies
    FROM (SELECT *, 1 AS run FROM export_rejects UNION ALL SELECT *, 2 FROM merged_rejects)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (run, copies),
    sum(copies)::BIGINT AS stored_copies,
    count(*)::INTEGER AS run_count,
    max(copies) AS true_copies
FROM per_run
GROUP BY ALL
