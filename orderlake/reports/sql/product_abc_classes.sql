WITH ranked AS (
    SELECT
        product_id,
        round(sum(revenue), 4) AS rev,
        row_number() OVER (ORDER BY rev DESC, product_id) AS position
    FROM export_fact
    GROUP BY product_id
    HAVING rev > 0
), summed AS (
    SELECT
        *,
        sum(rev::DECIMAL(30, 4)) OVER (ORDER BY position) AS so_far,
        sum(rev::DECIMAL(30, 4)) OVER () AS total
    FROM ranked
)
SELECT
    product_id, rev, position,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - rev::DECIMAL(30, 4)) * 100 < total * 80 THEN 'A'
         WHEN (so_far - rev::DECIMAL(30, 4)) * 100 < total * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM summed
