SELECT
    product_id,
    price AS list_price,
    count(*) AS order_count,
    sum(qty * unit_price) AS revenue,
    sum(qty * price) AS list_revenue,
    sum(qty * unit_price) / sum(qty * price) AS realization,
    count(*) FILTER (unit_price < price) AS below_list,
    count(*) FILTER (unit_price > price) AS above_list,
    min(unit_price) AS min_price,
    max(unit_price) AS max_price
FROM export_fact JOIN dim_products USING (product_id)
WHERE unit_price IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY product_id, price
