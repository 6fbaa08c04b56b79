WITH daily AS (
    SELECT state, order_date, coalesce(sum(revenue), 0) AS revenue
    FROM export_fact JOIN dim_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    sum(other.revenue) FILTER (this.order_date - other.order_date <= 6) AS revenue_7d,
    sum(other.revenue) FILTER (other.order_date >= date_trunc('month', this.order_date)) AS month_to_date,
    coalesce(sum(other.revenue) FILTER (this.order_date - other.order_date = 7), 0) AS week_ago
FROM daily AS this
JOIN daily AS other ON other.state IS NOT DISTINCT FROM this.state AND other.order_date <= this.order_date
GROUP BY ALL
