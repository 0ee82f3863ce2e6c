-- customer_visit_days: reference SQL (DuckDB) for the report of the same name.
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visit_count
FROM purchases GROUP BY customer_id
