-- items_ordered: reference SQL (DuckDB) for the report of the same name.
SELECT CAST(COUNT(*) AS BIGINT) AS number_of_pizza_ordered FROM customer_orders
