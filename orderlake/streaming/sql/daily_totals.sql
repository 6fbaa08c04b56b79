SELECT order_date, count(*) AS order_count, sum(revenue) AS daily_revenue
FROM merged_fact
GROUP BY order_date
