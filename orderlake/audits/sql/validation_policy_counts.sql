WITH verdicts AS (
    SELECT 'default' AS name, order_id, failed = '' AS is_valid, false AS is_lost FROM judged_orders
    UNION ALL
    SELECT 'reference', order_id, failed = '', failed = 'qty' AND qty IS NULL FROM judged_orders
    UNION ALL
    SELECT 'strict', order_id, failed = '' AND order_id IS NOT NULL AND order_ts_parsed IS NOT NULL, false
    FROM judged_orders
)
SELECT
    policy,
    count(name) AS total_raw,
    count(DISTINCT [order_id]) FILTER (is_valid) AS total_valid,
    total_raw - total_valid - count(*) FILTER (is_lost) AS total_invalid,
    count(*) FILTER (is_lost) AS total_lost
FROM (VALUES ('default'), ('reference'), ('strict')) AS policies(policy)
LEFT JOIN verdicts ON name = policy
GROUP BY policy
