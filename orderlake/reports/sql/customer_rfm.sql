WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2024-04-01' - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count,
        round(coalesce(sum(revenue), 0), 4) AS lifetime_value
    FROM export_fact
    WHERE order_date < DATE '2024-04-01'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM buyers
