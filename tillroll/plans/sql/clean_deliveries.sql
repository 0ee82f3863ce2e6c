-- clean_deliveries: reference SQL (DuckDB) for the report of the same name.
WITH d AS (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration FROM runner_orders)
SELECT order_id, runner_id,
       CASE WHEN pickup_time = 'null' OR distance = 'null' OR duration = 'null' THEN 'failed'
            WHEN pickup_time IS NULL OR distance IS NULL OR duration IS NULL THEN 'unknown'
            ELSE 'delivered' END AS status,
       CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_at,
       TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]*)?)', 1), '') AS DECIMAL(12,3)) AS distance_km,
       TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) AS duration_min,
       pickup_time AS pickup_time_raw, distance AS distance_raw, duration AS duration_raw
FROM d
