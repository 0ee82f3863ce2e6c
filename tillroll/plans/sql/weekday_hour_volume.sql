-- weekday_hour_volume: reference SQL (DuckDB) for the report of the same name.
SELECT CAST(isodow(order_time) AS INTEGER) AS iso_weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS pizzas, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM customer_orders GROUP BY 1, 2
