WITH neighbours AS (
    SELECT
        coalesce(nullif(upper(trim(status, ' ')), ''), 'UNKNOWN') AS from_status,
        lead(from_status) OVER (PARTITION BY order_id ORDER BY version_no) AS to_status,
        date_diff('second', valid_from, valid_to) AS duration
    FROM order_version_history
    WHERE order_id IS NOT NULL AND valid_from IS NOT NULL
)
SELECT
    from_status, to_status,
    count(*) AS moves, median(duration) AS median_seconds, max(duration) AS max_seconds
FROM neighbours
WHERE from_status <> to_status
GROUP BY from_status, to_status
