-- ingredient_demand_by_week: reference SQL (DuckDB) for the report of the same name.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration FROM runner_orders
),
delivered AS (
    SELECT order_id, runner_id, pickup_time,
           TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at,
           TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]*)?)', 1), '') AS DECIMAL(12,3)) AS km,
           TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) AS minutes
    FROM deliveries
    WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
      AND distance IS NOT NULL AND distance <> 'null'
      AND duration IS NOT NULL AND duration <> 'null'
),
x AS (
    SELECT ROW_NUMBER() OVER () AS rid, c.order_id, c.order_time, list_transform(list_filter(list_transform(string_split(COALESCE(c.exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ex,
           list_transform(list_filter(list_transform(string_split(COALESCE(c.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ad, list_transform(list_filter(list_transform(string_split(COALESCE(r.toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS rc
    FROM customer_orders c LEFT JOIN pizza_recipes r ON r.pizza_id = c.pizza_id JOIN delivered d ON d.order_id = c.order_id
),
q AS (
    SELECT CAST(date_trunc('week', x.order_time) AS DATE) AS week_start, t.topping_id, t.topping_name, (CASE WHEN list_contains(COALESCE(x.rc, []), t.topping_id) AND NOT list_contains(x.ex, t.topping_id) THEN 1 ELSE 0 END
            + CASE WHEN list_contains(x.ad, t.topping_id) THEN 1 ELSE 0 END) AS qty
    FROM x CROSS JOIN pizza_toppings t
)
SELECT week_start, topping_id, topping_name, CAST(SUM(qty) AS BIGINT) AS quantity
FROM q GROUP BY 1, 2, 3 HAVING SUM(qty) > 0
