-- most_common_exclusion: reference SQL (DuckDB) for the report of the same name.
WITH t AS (SELECT UNNEST(list_transform(list_filter(list_transform(string_split(COALESCE(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT))) AS tid FROM customer_orders),
c AS (
    SELECT pt.topping_name, COUNT(*) AS n
    FROM t JOIN pizza_toppings pt ON pt.topping_id = t.tid GROUP BY pt.topping_id, pt.topping_name
)
SELECT topping_name AS excluded_ingredient, CAST(n AS BIGINT) AS number_of_pizzas
FROM c WHERE n = (SELECT MAX(n) FROM c)
