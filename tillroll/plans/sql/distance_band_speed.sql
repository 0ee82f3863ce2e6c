-- distance_band_speed: reference SQL (DuckDB) for the report of the same name.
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
SELECT CASE WHEN km < 5 THEN '0-5' WHEN km < 10 THEN '5-10' WHEN km < 20 THEN '10-20' ELSE '20+' END AS band,
       CAST(COUNT(*) AS BIGINT) AS deliveries, AVG(CAST(minutes AS DOUBLE)) AS mean_minutes,
       AVG(CASE WHEN minutes > 0 THEN CAST(km AS DOUBLE) * 60 / minutes END) AS mean_speed_kmh
FROM delivered GROUP BY 1
