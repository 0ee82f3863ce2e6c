-- customer_loyalty_summary: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id),
pm AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.price
    FROM purchases p LEFT JOIN menu m ON m.product_id = p.product_id
)
SELECT pm.customer_id,
       CAST(COALESCE(SUM(pm.price), 0) AS BIGINT) AS total_sales,
       CAST(COUNT(DISTINCT pm.order_date) AS BIGINT) AS visit_count,
       CAST(COALESCE(SUM(pm.price * CASE WHEN pm.product_id = 1 THEN 20 ELSE 10 END), 0) AS BIGINT) AS total_points,
       MAX(mem.join_date) IS NOT NULL AS is_member,
       MAX(mem.join_date) AS join_date,
       CAST(CASE WHEN MAX(mem.join_date) IS NULL THEN NULL
                 ELSE COALESCE(SUM(CASE WHEN pm.order_date < mem.join_date THEN pm.price END), 0) END AS BIGINT)
           AS pre_join_sales
FROM pm LEFT JOIN mem ON mem.customer_id = pm.customer_id
GROUP BY pm.customer_id
