-- customer_cumulative_spend: reference SQL (DuckDB) for the report of the same name.
WITH g AS (
    SELECT p.customer_id, p.order_date, COUNT(*) AS items, SUM(m.price) AS day_sales
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    GROUP BY p.customer_id, p.order_date
)
SELECT customer_id, order_date, CAST(items AS BIGINT) AS items, CAST(day_sales AS BIGINT) AS day_sales,
       CAST(SUM(day_sales) OVER (PARTITION BY customer_id ORDER BY order_date) AS BIGINT) AS running_sales
FROM g
