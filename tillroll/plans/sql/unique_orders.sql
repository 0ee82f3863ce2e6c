-- unique_orders: reference SQL (DuckDB) for the report of the same name.
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_order_count FROM customer_orders
