-- loyalty_points_promo: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'salmon nigiri set'
                                 OR p.order_date <= mem.join_date + 6 THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM purchases p JOIN menu m ON m.product_id = p.product_id
JOIN mem ON mem.customer_id = p.customer_id
WHERE p.order_date >= mem.join_date AND p.order_date <= last_day(DATE '2025-01-31')
GROUP BY p.customer_id
