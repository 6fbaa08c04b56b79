SELECT product_id, sum(revenue) AS rev
FROM judged_orders
WHERE source = 'raw'
GROUP BY product_id
ORDER BY round(rev, 4) DESC NULLS LAST, product_id NULLS LAST
