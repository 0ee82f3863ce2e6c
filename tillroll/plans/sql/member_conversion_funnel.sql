-- member_conversion_funnel: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id),
d AS (
    SELECT p.customer_id, MIN(p.order_date) AS first_day, MAX(p.order_date) AS last_day
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    GROUP BY p.customer_id
),
x AS (
    SELECT d.*, mem.join_date,
           mem.join_date IS NOT NULL AND mem.join_date BETWEEN d.first_day AND d.first_day + 30 AS joined
    FROM d LEFT JOIN mem ON mem.customer_id = d.customer_id
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS new_diners,
       CAST(COUNT(*) FILTER (WHERE joined) AS BIGINT) AS joined_within_window,
       CAST(COUNT(*) FILTER (WHERE joined AND last_day > join_date) AS BIGINT) AS bought_after_joining
FROM x GROUP BY 1
