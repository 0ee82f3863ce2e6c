-- largest_delivered_order: reference SQL (DuckDB) for the report of the same name.
WITH q AS (SELECT DISTINCT order_id FROM runner_orders WHERE distance IS NOT NULL AND distance <> 'null'),
s AS (SELECT order_id, COUNT(*) AS n FROM customer_orders WHERE order_id IN (SELECT order_id FROM q) GROUP BY order_id)
SELECT CAST(MAX(n) AS BIGINT) AS pizza_count FROM s
