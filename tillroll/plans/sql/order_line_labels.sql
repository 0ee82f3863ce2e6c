-- order_line_labels: reference SQL (DuckDB) for the report of the same name.
WITH x AS (
    SELECT ROW_NUMBER() OVER () AS rid, c.order_id, n.pizza_name,
           list_transform(list_filter(list_transform(string_split(COALESCE(c.exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ex, list_transform(list_filter(list_transform(string_split(COALESCE(c.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ad
    FROM customer_orders c JOIN pizza_names n ON n.pizza_id = c.pizza_id
),
e AS (
    SELECT u.rid, string_agg(DISTINCT pt.topping_name, ', ' ORDER BY pt.topping_name) AS s
    FROM (SELECT rid, UNNEST(ex) AS tid FROM x) u JOIN pizza_toppings pt ON pt.topping_id = u.tid GROUP BY u.rid
),
a AS (
    SELECT u.rid, string_agg(DISTINCT pt.topping_name, ', ' ORDER BY pt.topping_name) AS s
    FROM (SELECT rid, UNNEST(ad) AS tid FROM x) u JOIN pizza_toppings pt ON pt.topping_id = u.tid GROUP BY u.rid
)
SELECT x.order_id,
       x.pizza_name || COALESCE(' - Exclude ' || e.s, '') || COALESCE(' - Extra ' || a.s, '')
           AS pizza_name_exclusions_and_extras
FROM x LEFT JOIN e ON e.rid = x.rid LEFT JOIN a ON a.rid = x.rid
