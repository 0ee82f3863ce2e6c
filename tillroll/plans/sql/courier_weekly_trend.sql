-- courier_weekly_trend: reference SQL (DuckDB) for the report of the same name.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration FROM runner_orders
),
delivered AS (
    SELECT order_id, runner_id, TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at
    FROM deliveries
    WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
      AND distance IS NOT NULL AND distance <> 'null'
      AND duration IS NOT NULL AND duration <> 'null'
),
current_rating AS (
    SELECT order_id, rating FROM rating_feed WHERE rating BETWEEN 1 AND 5
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rating_time DESC, rating DESC) = 1
),
o AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY order_id),
per AS (
    SELECT d.runner_id, CAST(date_trunc('week', d.pickup_at) AS DATE) AS week_start,
           CAST(trunc(date_diff('second', o.t, d.pickup_at) / 60.0) AS DOUBLE) AS w,
           CAST(r.rating AS DOUBLE) AS rating
    FROM delivered d LEFT JOIN o ON o.order_id = d.order_id LEFT JOIN current_rating r ON r.order_id = d.order_id
    WHERE d.pickup_at IS NOT NULL
),
wk AS (
    SELECT runner_id, week_start, COUNT(*) AS n, AVG(w) AS mw, AVG(rating) AS mr FROM per GROUP BY 1, 2
)
SELECT a.runner_id, a.week_start, CAST(a.n AS BIGINT) AS deliveries, a.mw AS mean_wait_minutes,
       a.mr AS mean_rating, CAST(b.n AS BIGINT) AS prev_deliveries, CAST(a.n - b.n AS BIGINT) AS change
FROM wk a LEFT JOIN wk b ON b.runner_id = a.runner_id AND b.week_start = a.week_start - 7
