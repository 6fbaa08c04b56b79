SELECT order_id, order_ts, report_date FROM typed_export LEFT JOIN leading_dates USING (order_ts)
