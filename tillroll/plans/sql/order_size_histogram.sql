-- order_size_histogram: reference SQL (DuckDB) for the report of the same name.
WITH s AS (SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id)
SELECT CAST(n AS BIGINT) AS items_in_order, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(n) AS BIGINT) AS pizzas
FROM s GROUP BY n
