-- order_line_ingredients: reference SQL (DuckDB) for the report of the same name.
WITH x AS (
    SELECT ROW_NUMBER() OVER () AS rid, c.order_id, c.order_time, list_transform(list_filter(list_transform(string_split(COALESCE(c.exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ex,
           list_transform(list_filter(list_transform(string_split(COALESCE(c.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ad, list_transform(list_filter(list_transform(string_split(COALESCE(r.toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS rc, n.pizza_name
    FROM customer_orders c LEFT JOIN pizza_recipes r ON r.pizza_id = c.pizza_id JOIN pizza_names n ON n.pizza_id = c.pizza_id
),
q AS (
    SELECT x.rid, t.topping_name, (CASE WHEN list_contains(COALESCE(x.rc, []), t.topping_id) AND NOT list_contains(x.ex, t.topping_id) THEN 1 ELSE 0 END
            + CASE WHEN list_contains(x.ad, t.topping_id) THEN 1 ELSE 0 END) AS qty
    FROM x CROSS JOIN pizza_toppings t
),
e AS (
    SELECT rid, string_agg(CASE WHEN qty = 2 THEN '2x' ELSE '' END || topping_name, ', '
                           ORDER BY CASE WHEN qty = 2 THEN '2x' ELSE '' END || topping_name) AS s
    FROM q WHERE qty > 0 GROUP BY rid
)
SELECT x.order_id, x.pizza_name || ': ' || e.s AS all_ingredients
FROM x JOIN e ON e.rid = x.rid
