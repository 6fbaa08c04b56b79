SELECT customer_id, rev AS lifetime_value
FROM revenue_per_customer
ORDER BY round(rev, 4) DESC NULLS LAST, customer_id NULLS LAST
LIMIT 20
