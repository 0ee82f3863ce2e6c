-- member_first_week: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id),
mp AS (SELECT p.customer_id, p.order_date, m.price FROM purchases p JOIN menu m ON m.product_id = p.product_id)
SELECT mem.customer_id, mem.join_date,
       CAST(COUNT(mp.price) AS BIGINT) AS items,
       CAST(COALESCE(SUM(mp.price), 0) AS BIGINT) AS sales,
       CAST(COALESCE(SUM(mp.price * 20), 0) AS BIGINT) AS points
FROM mem LEFT JOIN mp ON mp.customer_id = mem.customer_id
     AND mp.order_date BETWEEN mem.join_date AND mem.join_date + 6
GROUP BY mem.customer_id, mem.join_date
