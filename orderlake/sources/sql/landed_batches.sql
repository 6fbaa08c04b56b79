SELECT
    strftime(make_timestamp(epoch_us(landed_at)), 'orders_%Y%m%d_%H%M%S.json') AS batch_name,
    order_id, customer_id, product_id, order_ts, qty,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
    status
FROM order_increments
