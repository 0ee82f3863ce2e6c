-- first_item_after_joining: reference SQL (DuckDB) for the report of the same name.
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT p.customer_id, m.product_name
FROM purchases p JOIN menu m ON m.product_id = p.product_id
JOIN mem ON mem.customer_id = p.customer_id
WHERE p.order_date > mem.join_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.order_date ASC, p.product_id ASC) = 1
