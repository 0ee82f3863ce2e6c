-- loyalty_points: reference SQL (DuckDB) for the report of the same name.
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON m.product_id = p.product_id
GROUP BY p.customer_id
