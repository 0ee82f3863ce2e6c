-- courier_shifts: reference SQL (DuckDB) for the report of the same name.
WITH d AS (
    SELECT DISTINCT order_id, runner_id, TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS s,
           TRY_CAST(regexp_extract(duration, '^\s*([0-9]+)', 1) AS BIGINT) AS m
    FROM runner_orders WHERE pickup_time <> 'null' AND distance <> 'null' AND duration <> 'null'
),
trips AS (SELECT runner_id, s, s + to_minutes(m) AS e FROM d WHERE m IS NOT NULL AND s IS NOT NULL),
prior AS (
    SELECT *, MAX(e) OVER (PARTITION BY runner_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b FROM trips
),
shifts AS (
    SELECT *, SUM(CASE WHEN b IS NULL OR s > b + INTERVAL 120 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY runner_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM prior
)
SELECT runner_id, MIN(s) AS shift_start, MAX(e) AS shift_end, COUNT(*) AS deliveries,
       CAST(FLOOR(SUM(GREATEST(0, epoch(e) - epoch(GREATEST(s, COALESCE(b, s))))) / 60) AS BIGINT) AS busy_minutes
FROM shifts GROUP BY runner_id, k
