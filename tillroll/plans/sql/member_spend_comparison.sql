-- member_spend_comparison: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id),
x AS (
    SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.price,
           CASE WHEN mem.join_date IS NULL THEN 'non_member'
                WHEN p.order_date >= mem.join_date THEN 'member'
                ELSE 'pre_member' END AS segment
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    LEFT JOIN mem ON mem.customer_id = p.customer_id
)
SELECT month, segment, CAST(COUNT(*) AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS diners, CAST(SUM(price) AS BIGINT) AS sales
FROM x GROUP BY month, segment
