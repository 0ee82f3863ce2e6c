-- orphan_records: reference SQL (DuckDB) for the report of the same name.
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
lo AS (SELECT DISTINCT order_id FROM customer_orders)
SELECT 'order_without_delivery' AS kind,
       CAST((SELECT COUNT(*) FROM lo WHERE order_id NOT IN (SELECT order_id FROM deliveries)) AS BIGINT) AS records
UNION ALL
SELECT 'delivery_without_lines',
       CAST((SELECT COUNT(DISTINCT order_id) FROM deliveries WHERE order_id NOT IN (SELECT order_id FROM lo)) AS BIGINT)
UNION ALL
SELECT 'rating_without_delivery',
       CAST((SELECT COUNT(*) FROM rating_feed WHERE order_id NOT IN (SELECT order_id FROM delivered)) AS BIGINT)
UNION ALL
SELECT 'rating_courier_mismatch',
       CAST((SELECT COUNT(*) FROM rating_feed f JOIN (SELECT DISTINCT order_id, runner_id FROM runner_orders) d
             ON d.order_id = f.order_id WHERE f.runner_id IS DISTINCT FROM d.runner_id) AS BIGINT)
UNION ALL
SELECT 'line_unknown_pizza',
       CAST((SELECT COUNT(*) FROM customer_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
             OR pizza_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'delivery_unknown_courier',
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT order_id, runner_id FROM runner_orders)
             WHERE runner_id NOT IN (SELECT runner_id FROM runners) OR runner_id IS NULL) AS BIGINT)
