-- courier_idle_time: reference SQL (DuckDB) for the report of the same name.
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
    SELECT runner_id, pickup_at, minutes,
           LEAD(pickup_at) OVER (PARTITION BY runner_id ORDER BY pickup_at, order_id) AS nxt
    FROM delivered WHERE pickup_at IS NOT NULL
),
g AS (
    SELECT runner_id, CAST(trunc(date_diff('second', pickup_at + to_minutes(minutes), nxt) / 60.0) AS BIGINT) AS idle
    FROM x WHERE nxt IS NOT NULL AND CAST(nxt AS DATE) = CAST(pickup_at AS DATE) AND minutes IS NOT NULL
)
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS gaps, AVG(idle) AS mean_idle_minutes,
       CAST(MAX(idle) AS BIGINT) AS max_idle_minutes
FROM g GROUP BY runner_id
