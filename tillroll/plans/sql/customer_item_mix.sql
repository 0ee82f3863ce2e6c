-- customer_item_mix: reference SQL (DuckDB) for the report of the same name.
SELECT c.customer_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS number_of_pizzas_delivered
FROM customer_orders c JOIN pizza_names n ON n.pizza_id = c.pizza_id
GROUP BY c.customer_id, n.pizza_name
