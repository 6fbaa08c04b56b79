WITH members AS (
    SELECT
        customer_id,
        CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created_at NOT LIKE '0000%'
             THEN date_trunc('month', TRY_CAST(created_at[:10] AS DATE))::DATE END AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customers
    WHERE customer_id IS NOT NULL
), months AS (
    SELECT
        cohort_month,
        date_trunc('month', order_date)::DATE AS order_month,
        cohort_size,
        count(DISTINCT customer_id) AS buyers,
        coalesce(sum(revenue), 0) AS revenue
    FROM export_fact JOIN members USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    cohort_month, order_month, cohort_size, buyers,
    buyers / cohort_size AS active_share,
    revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY order_month) / cohort_size AS value_per_member
FROM months
