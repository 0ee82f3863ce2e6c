-- order_status_funnel: reference SQL (DuckDB) for the report of the same name.
WITH o AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY order_id),
d AS (SELECT DISTINCT order_id, pickup_time, distance, duration FROM runner_orders),
st AS (
    SELECT order_id,
           CASE WHEN pickup_time = 'null' OR distance = 'null' OR duration = 'null' THEN 'failed'
                WHEN pickup_time IS NULL OR distance IS NULL OR duration IS NULL THEN 'unknown'
                ELSE 'delivered' END AS status
    FROM d
),
r AS (SELECT DISTINCT order_id FROM rating_feed)
SELECT CAST(date_trunc('month', o.t) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS placed,
       CAST(COUNT(st.order_id) AS BIGINT) AS dispatched,
       CAST(COUNT(*) FILTER (WHERE st.status = 'delivered') AS BIGINT) AS delivered,
       CAST(COUNT(*) FILTER (WHERE st.status = 'failed') AS BIGINT) AS failed,
       CAST(COUNT(r.order_id) AS BIGINT) AS rated
FROM o LEFT JOIN st ON st.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
GROUP BY 1
