-- deliveries_on_road: reference SQL (DuckDB) for the report of the same name.
WITH d AS (
    SELECT DISTINCT order_id, runner_id, TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS s,
           TRY_CAST(regexp_extract(duration, '^\s*([0-9]+)', 1) AS BIGINT) AS m
    FROM runner_orders WHERE pickup_time <> 'null' AND distance <> 'null' AND duration <> 'null'
),
trips AS (SELECT s, s + to_minutes(m) AS e FROM d WHERE m > 0 AND s IS NOT NULL),
hours AS (
    SELECT s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
    FROM trips
),
moments AS (SELECT DISTINCT h, GREATEST(s, h) AS t FROM hours),
present AS (SELECT m.h, m.t, COUNT(*) AS n FROM moments m JOIN hours x ON x.h = m.h AND x.s <= m.t AND x.e > m.t GROUP BY 1, 2),
peaks AS (SELECT h, MAX(n) AS peak FROM present GROUP BY 1)
SELECT h AS hour_start, COUNT(*) AS deliveries, ANY_VALUE(peak) AS peak FROM hours JOIN peaks USING (h) GROUP BY 1
