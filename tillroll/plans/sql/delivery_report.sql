-- delivery_report: reference SQL (DuckDB) for the report of the same name.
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
o AS (
    SELECT order_id, first(customer_id ORDER BY order_time NULLS LAST, customer_id NULLS LAST) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS n
    FROM customer_orders GROUP BY order_id
),
r AS (SELECT DISTINCT order_id, rating FROM rating_feed)
SELECT o.customer_id, d.order_id, d.runner_id, r.rating,
       strftime(o.order_time, '%Y-%m-%d %H:%M:%S') AS order_time, d.pickup_time,
       CAST(trunc(date_diff('second', o.order_time, d.pickup_at) / 60.0) AS BIGINT) AS time_between_order_and_pickup,
       d.minutes AS delivery_time_in_minutes,
       CAST(CASE WHEN d.minutes > 0 THEN (CAST(d.km * 60000 AS BIGINT) * 2 + d.minutes * 1000) // (d.minutes * 2000) END AS BIGINT) AS average_speed,
       CAST(o.n AS BIGINT) AS number_of_pizzas
FROM delivered d JOIN o ON o.order_id = d.order_id JOIN r ON r.order_id = d.order_id
