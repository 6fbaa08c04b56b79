SELECT report_date AS order_date, sum(revenue) AS daily_revenue
FROM merged_fact LEFT JOIN leading_dates USING (order_ts)
GROUP BY report_date
ORDER BY report_date NULLS LAST
