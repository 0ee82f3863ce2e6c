-- monthly_points_statement: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id),
x AS (
    SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
           m.price * CASE WHEN m.product_name = 'salmon nigiri set'
                            OR p.order_date <= mem.join_date + 6 THEN 20 ELSE 10 END AS pts
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    JOIN mem ON mem.customer_id = p.customer_id
    WHERE p.order_date >= mem.join_date
),
g AS (SELECT customer_id, month, SUM(pts) AS points FROM x GROUP BY customer_id, month)
SELECT customer_id, month, CAST(points AS BIGINT) AS points,
       CAST(SUM(points) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS balance
FROM g
