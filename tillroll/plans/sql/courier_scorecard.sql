-- courier_scorecard: reference SQL (DuckDB) for the report of the same name.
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
current_rating AS (
    SELECT order_id, customer_id, runner_id, rating, rating_time
    FROM rating_feed
    WHERE rating BETWEEN 1 AND 5
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id
                               ORDER BY rating_time DESC, rating DESC, customer_id DESC, runner_id DESC) = 1
),
o AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY order_id),
per AS (
    SELECT d.order_id, d.runner_id,
           CAST(CAST(trunc(date_diff('second', o.t, d.pickup_at) / 60.0) AS BIGINT) AS DOUBLE) AS w,
           CASE WHEN d.minutes <> 0 THEN CAST(d.km AS DOUBLE) * 60 / d.minutes END AS sp,
           CAST(cr.rating AS DOUBLE) AS rating
    FROM delivered d LEFT JOIN o ON o.order_id = d.order_id LEFT JOIN current_rating cr ON cr.order_id = d.order_id
),
dd AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders),
sr AS (
    SELECT runner_id,
           CASE WHEN s + f > 0 THEN (200 * s + (s + f)) // (2 * (s + f)) END AS pct
    FROM (SELECT runner_id,
                 COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND pickup_time <> 'null') AS s,
                 COUNT(*) FILTER (WHERE pickup_time = 'null') AS f
          FROM dd GROUP BY runner_id)
),
agg AS (
    SELECT runner_id, COUNT(*) AS n, AVG(w) AS w, AVG(sp) AS sp, AVG(rating) AS rating FROM per GROUP BY runner_id
)
SELECT r.runner_id, r.registration_date, CAST(COALESCE(agg.n, 0) AS BIGINT) AS delivered_orders,
       CAST(sr.pct AS BIGINT) AS success_percent, agg.w AS avg_wait_minutes, agg.sp AS avg_speed_kmh,
       agg.rating AS avg_rating
FROM runners r LEFT JOIN agg ON agg.runner_id = r.runner_id LEFT JOIN sr ON sr.runner_id = r.runner_id
