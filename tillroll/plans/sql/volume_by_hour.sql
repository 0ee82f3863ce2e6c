-- volume_by_hour: reference SQL (DuckDB) for the report of the same name.
SELECT CAST(hour(order_time) AS INTEGER) AS hours, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders GROUP BY 1
