SELECT *
FROM revenue_per_product
ORDER BY round(rev, 4) DESC NULLS LAST, product_id NULLS LAST
LIMIT 10
