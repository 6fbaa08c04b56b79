SELECT report_date AS order_date, sum(qty * unit_price) AS daily_revenue
FROM export_rows_with_time LEFT JOIN leading_dates USING (order_ts)
GROUP BY report_date
ORDER BY report_date NULLS LAST
