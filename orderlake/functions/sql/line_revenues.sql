SELECT order_id, qty, unit_price, revenue FROM judged_orders WHERE source = 'raw'
