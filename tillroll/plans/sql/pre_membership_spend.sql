-- pre_membership_spend: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT p.customer_id, CAST(COUNT(*) AS BIGINT) AS total_items, CAST(SUM(m.price) AS BIGINT) AS total_sales
FROM purchases p JOIN menu m ON m.product_id = p.product_id
JOIN mem ON mem.customer_id = p.customer_id
WHERE p.order_date < mem.join_date
GROUP BY p.customer_id
