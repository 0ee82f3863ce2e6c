-- menu_item_addition: reference SQL (DuckDB) for the report of the same name.
SELECT n.pizza_id, n.pizza_name, r.toppings
FROM pizza_names n LEFT JOIN pizza_recipes r ON r.pizza_id = n.pizza_id
UNION ALL
SELECT 13, 'Full House', (SELECT array_to_string(list_sort(list(DISTINCT topping_id)), ', ') FROM pizza_toppings)
