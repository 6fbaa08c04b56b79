WITH totals AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category,
           count(*) AS order_count, sum(qty)::BIGINT AS units, sum(revenue) AS revenue
    FROM export_fact LEFT JOIN dim_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    CASE WHEN round(sum(this.revenue) OVER months, 4) <> 0
         THEN this.revenue / sum(this.revenue) OVER months END AS month_share,
    earlier.revenue AS previous_revenue
FROM totals AS this
LEFT JOIN totals AS earlier
       ON earlier.category IS NOT DISTINCT FROM this.category
      AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WINDOW months AS (PARTITION BY this.month_start)
