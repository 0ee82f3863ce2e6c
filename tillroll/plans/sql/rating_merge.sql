-- rating_merge: reference SQL (DuckDB) for the report of the same name.
WITH current_rating AS (
    SELECT order_id, customer_id, runner_id, rating, rating_time
    FROM rating_feed
    WHERE rating BETWEEN 1 AND 5
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id
                               ORDER BY rating_time DESC, rating DESC, customer_id DESC, runner_id DESC) = 1
)
SELECT order_id, customer_id, runner_id, rating, rating_time FROM current_rating
