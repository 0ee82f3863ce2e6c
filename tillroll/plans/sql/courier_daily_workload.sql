-- courier_daily_workload: reference SQL (DuckDB) for the report of the same name.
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
SELECT runner_id, CAST(pickup_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(SUM(km) AS DECIMAL(22,3)) AS km, CAST(SUM(minutes) AS BIGINT) AS minutes,
       MIN(pickup_at) AS first_pickup, MAX(pickup_at) AS last_pickup
FROM delivered GROUP BY 1, 2
