-- customer_order_summary: reference SQL (DuckDB) for the report of the same name.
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
    SELECT c.customer_id, c.order_id, c.order_time, c.extras, d.order_id IS NOT NULL AS dlv, n.pizza_name
    FROM customer_orders c
    LEFT JOIN delivered d ON d.order_id = c.order_id
    LEFT JOIN pizza_names n ON n.pizza_id = c.pizza_id
)
SELECT customer_id,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS pizzas,
       CAST(COUNT(*) FILTER (WHERE dlv) AS BIGINT) AS delivered_pizzas,
       CAST(COALESCE(SUM(CASE WHEN dlv AND pizza_name IS NOT NULL
                              THEN CASE WHEN pizza_name = 'Butcher Block' THEN 12 ELSE 10 END + len(list_filter(list_transform(string_split(COALESCE(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+'))) END), 0) AS BIGINT) AS revenue,
       MIN(order_time) AS first_order, MAX(order_time) AS last_order
FROM x GROUP BY customer_id
