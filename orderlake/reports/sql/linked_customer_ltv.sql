WITH RECURSIVE addresses AS (
    SELECT DISTINCT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND contains(email, '@')
), links AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_holder FROM addresses
), neighbours AS (
    SELECT customer_id AS here, first_holder AS there FROM links
    UNION
    SELECT first_holder, customer_id FROM links
), reachable AS (
    -- Only an id without a smaller neighbour can be the smallest of its group.
    SELECT DISTINCT customer_id AS origin, customer_id
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT here FROM neighbours WHERE there < here)
    UNION
    SELECT origin, there FROM reachable JOIN neighbours ON here = customer_id
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY customer_id
), spend AS (
    SELECT customer_id, sum(revenue) AS revenue FROM export_fact GROUP BY customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(revenue) OVER (PARTITION BY group_id), 0) AS group_value
FROM members LEFT JOIN spend USING (customer_id)
