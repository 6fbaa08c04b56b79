SELECT order_id, order_ts, order_ts_parsed FROM judged_orders WHERE source = 'raw'
