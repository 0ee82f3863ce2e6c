-- rating_history: reference SQL (DuckDB) for the report of the same name.
WITH v AS (SELECT order_id, rating_time AS t, MAX(rating) AS rating FROM rating_feed WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2),
c AS (SELECT *, LAG(rating) OVER (PARTITION BY order_id ORDER BY t) AS b FROM v)
SELECT order_id, rating, t AS valid_from, LEAD(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to
FROM c WHERE b IS NULL OR b <> rating
