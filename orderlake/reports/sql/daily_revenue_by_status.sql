SELECT
    order_date,
    count(*) AS order_count,
    coalesce(sum(revenue) FILTER (kind = 'COMPLETED'), 0) AS completed_revenue,
    coalesce(sum(revenue) FILTER (kind = 'PENDING'), 0) AS pending_revenue,
    coalesce(sum(revenue) FILTER (kind = 'CANCELLED'), 0) AS cancelled_revenue,
    coalesce(sum(revenue) FILTER (kind NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')), 0) AS other_revenue,
    count(*) FILTER (kind = 'CANCELLED') / count(*) AS cancel_rate
FROM (SELECT *, upper(trim(coalesce(status, ''), ' ')) AS kind FROM merged_fact)
GROUP BY order_date
