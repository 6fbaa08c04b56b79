SELECT customer_id, sum(revenue) AS rev
FROM judged_orders
WHERE source = 'raw'
GROUP BY customer_id
