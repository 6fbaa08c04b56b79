SELECT order_id, order_ts, order_date, year, month, day FROM judged_orders WHERE source = 'raw'
