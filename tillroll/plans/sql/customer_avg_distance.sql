-- customer_avg_distance: reference SQL (DuckDB) for the report of the same name.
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
    SELECT c.customer_id, SUM(CAST(d.km * 1000 AS BIGINT)) AS milli, COUNT(*) AS n
    FROM customer_orders c JOIN delivered d ON d.order_id = c.order_id
    WHERE d.km IS NOT NULL GROUP BY c.customer_id
)
SELECT customer_id, CAST(CAST((2 * milli + 100 * n) // (200 * n) AS DECIMAL(18,0)) / 10 AS DECIMAL(16,1))
           AS average_distance_km
FROM x
