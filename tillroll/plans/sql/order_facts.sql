-- order_facts: reference SQL (DuckDB) for the report of the same name.
WITH ids AS (
    SELECT order_id FROM customer_orders UNION SELECT order_id FROM runner_orders UNION SELECT order_id FROM rating_feed
),
o AS (
    SELECT order_id, first(customer_id ORDER BY order_time NULLS LAST, customer_id NULLS LAST) AS customer_id,
           MIN(order_time) AS order_time, COUNT(*) AS pizzas
    FROM customer_orders GROUP BY order_id
),
e AS (
    SELECT order_id, SUM(CASE WHEN pizza_name = 'Butcher Block' THEN 12 ELSE 10 END
           + len(list_filter(string_split(coalesce(extras, ''), ','), lambda t: regexp_full_match(trim(t), '[0-9]+')))) AS earned
    FROM customer_orders JOIN pizza_names USING (pizza_id) GROUP BY order_id
),
d AS (
    SELECT DISTINCT order_id, runner_id,
           CASE WHEN pickup_time = 'null' OR distance = 'null' OR duration = 'null' THEN 'failed'
                WHEN pickup_time IS NULL OR distance IS NULL OR duration IS NULL THEN 'unknown' ELSE 'delivered' END AS status,
           TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at,
           TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]*)?)', 1), '') AS DECIMAL(12,3)) AS km
    FROM runner_orders
),
r AS (
    SELECT order_id, first(rating ORDER BY rating_time DESC NULLS LAST, rating DESC) AS rating
    FROM rating_feed WHERE rating BETWEEN 1 AND 5 GROUP BY order_id
)
SELECT ids.order_id, customer_id, order_time, coalesce(pizzas, 0) AS pizzas, runner_id, status,
       CASE WHEN status = 'delivered' THEN CAST(trunc(date_diff('second', order_time, pickup_at) / 60.0) AS BIGINT) END AS wait_minutes,
       CAST(CASE WHEN status = 'delivered' THEN coalesce(earned, 0) ELSE 0 END AS BIGINT) AS revenue,
       CAST(CASE WHEN status = 'delivered' THEN km * 0.30 ELSE 0 END AS DECIMAL(18,4)) AS courier_cost, rating
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN e USING (order_id) LEFT JOIN d USING (order_id) LEFT JOIN r USING (order_id)
