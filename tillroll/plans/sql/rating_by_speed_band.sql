-- rating_by_speed_band: reference SQL (DuckDB) for the report of the same name.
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
s AS (SELECT order_id, CAST(km AS DOUBLE) * 60 / minutes AS speed FROM delivered WHERE minutes > 0)
SELECT CASE WHEN speed < 20 THEN '<20' WHEN speed < 30 THEN '20-30' WHEN speed < 40 THEN '30-40' ELSE '40+' END AS band,
       CAST(COUNT(*) AS BIGINT) AS rated_orders, AVG(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM s JOIN current_rating r ON r.order_id = s.order_id
GROUP BY 1
