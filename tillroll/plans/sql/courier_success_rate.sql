-- courier_success_rate: reference SQL (DuckDB) for the report of the same name.
WITH d AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders),
c AS (
    SELECT runner_id,
           COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND pickup_time <> 'null') AS s,
           COUNT(*) FILTER (WHERE pickup_time = 'null') AS f
    FROM d GROUP BY runner_id
)
SELECT runner_id, CAST(CASE WHEN s + f > 0 THEN (200 * s + (s + f)) // (2 * (s + f)) END AS BIGINT)
           AS successful_delivery_percent
FROM c
