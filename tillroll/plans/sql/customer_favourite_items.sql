-- customer_favourite_items: reference SQL (DuckDB) for the report of the same name.
WITH c AS (
    SELECT p.customer_id, m.product_name, COUNT(*) AS n
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    GROUP BY p.customer_id, m.product_name
)
SELECT customer_id, product_name, CAST(n AS BIGINT) AS order_count
FROM c QUALIFY n = MAX(n) OVER (PARTITION BY customer_id)
