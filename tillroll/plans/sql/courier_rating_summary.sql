-- courier_rating_summary: reference SQL (DuckDB) for the report of the same name.
WITH current_rating AS (
    SELECT order_id, customer_id, runner_id, rating, rating_time
    FROM rating_feed
    WHERE rating BETWEEN 1 AND 5
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id
                               ORDER BY rating_time DESC, rating DESC, customer_id DESC, runner_id DESC) = 1
),
d AS (SELECT DISTINCT order_id, runner_id FROM runner_orders)
SELECT d.runner_id, CAST(COUNT(*) AS BIGINT) AS rated_orders, AVG(CAST(r.rating AS DOUBLE)) AS mean_rating,
       CAST(COUNT(*) FILTER (WHERE r.rating = 1) AS BIGINT) AS stars_1,
       CAST(COUNT(*) FILTER (WHERE r.rating = 2) AS BIGINT) AS stars_2,
       CAST(COUNT(*) FILTER (WHERE r.rating = 3) AS BIGINT) AS stars_3,
       CAST(COUNT(*) FILTER (WHERE r.rating = 4) AS BIGINT) AS stars_4,
       CAST(COUNT(*) FILTER (WHERE r.rating = 5) AS BIGINT) AS stars_5
FROM current_rating r JOIN d ON d.order_id = r.order_id
GROUP BY d.runner_id
