-- daily_revenue: reference SQL (DuckDB) for the report of the same name.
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
)
SELECT CAST(c.order_time AS DATE) AS order_date, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS pizzas,
       CAST(SUM(CASE WHEN n.pizza_name = 'Butcher Block' THEN 12 ELSE 10 END + len(list_filter(list_transform(string_split(COALESCE(c.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')))) AS BIGINT) AS revenue
FROM customer_orders c JOIN delivered d ON d.order_id = c.order_id JOIN pizza_names n ON n.pizza_id = c.pizza_id GROUP BY 1, 2
