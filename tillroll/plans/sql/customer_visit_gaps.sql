-- customer_visit_gaps: reference SQL (DuckDB) for the report of the same name.
WITH d AS (SELECT DISTINCT customer_id, order_date FROM purchases),
g AS (
    SELECT customer_id, order_date,
           date_diff('day', LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
    FROM d
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(date_diff('day', MIN(order_date), MAX(order_date)) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
