-- volume_by_weekday: reference SQL (DuckDB) for the report of the same name.
SELECT dayname(order_time) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders GROUP BY 1
