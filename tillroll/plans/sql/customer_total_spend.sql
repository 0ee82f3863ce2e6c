-- customer_total_spend: reference SQL (DuckDB) for the report of the same name.
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_sales
FROM purchases p JOIN menu m ON m.product_id = p.product_id
GROUP BY p.customer_id
