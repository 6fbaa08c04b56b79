SELECT
    state, category, month_start,
    grouping(state) = 1 AS all_states,
    grouping(category) = 1 AS all_categories,
    grouping(month_start) = 1 AS all_months,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers,
    sum(revenue) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM wide_orders)
GROUP BY CUBE (state, category, month_start)
HAVING count(*) > 0
