-- item_popularity_by_month: reference SQL (DuckDB) for the report of the same name.
WITH c AS (
    SELECT CAST(date_trunc('month', co.order_time) AS DATE) AS month, n.pizza_name, COUNT(*) AS pizzas
    FROM customer_orders co JOIN pizza_names n ON n.pizza_id = co.pizza_id
    GROUP BY 1, 2
)
SELECT month, pizza_name, CAST(pizzas AS BIGINT) AS pizzas,
       CAST(DENSE_RANK() OVER (PARTITION BY month ORDER BY pizzas DESC) AS INTEGER) AS rank
FROM c
