SELECT order_id, order_ts, order_date FROM judged_orders WHERE source = 'raw'
