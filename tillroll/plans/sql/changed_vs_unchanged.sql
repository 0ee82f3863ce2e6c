-- changed_vs_unchanged: reference SQL (DuckDB) for the report of the same name.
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
)
SELECT c.customer_id,
       CASE WHEN COALESCE(regexp_full_match(c.exclusions, '[0-9, ]+'), false) OR COALESCE(regexp_full_match(c.extras, '[0-9, ]+'), false) THEN 'Have changes' ELSE 'No changes' END
           AS changes,
       CAST(COUNT(*) AS BIGINT) AS number_of_pizzas
FROM customer_orders c JOIN delivered d ON d.order_id = c.order_id
GROUP BY 1, 2
