-- The rejects of a rebuild, counted under each of their causes.
SELECT
    cause,
    count(*) AS row_count,
    count_if(cause = reject_reason)::BIGINT AS sole_cause_rows,
    coalesce(sum(revenue) FILTER (cause = reject_reason), 0) AS sole_cause_revenue
FROM (SELECT *, unnest(string_split(reject_reason, ',')) AS cause FROM merged_rejects)
GROUP BY cause
