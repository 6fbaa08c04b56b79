SELECT
    report_date,
    coalesce(sum(revenue), 0) AS raw_revenue,
    coalesce(sum(revenue) FILTER (failed <> ''), 0) AS invalid_revenue,
    coalesce(sum(revenue) FILTER (age_in_source > 1), 0) AS superseded_revenue,
    coalesce(sum(revenue) FILTER (age_in_source = 1 AND order_date IS NULL), 0) AS undated_revenue,
    coalesce(sum(revenue) FILTER (age_in_source = 1 AND order_date IS NOT NULL), 0) AS curated_revenue
FROM ranked_orders LEFT JOIN leading_dates USING (order_ts)
WHERE source = 'raw'
GROUP BY report_date
