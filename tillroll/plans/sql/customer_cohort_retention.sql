-- customer_cohort_retention: reference SQL (DuckDB) for the report of the same name.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM customer_orders),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
x AS (
    SELECT c.cohort, (year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS months_since
    FROM a JOIN c ON c.customer_id = a.customer_id
)
SELECT x.cohort, CAST(x.months_since AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(MAX(sizes.cohort_size) AS BIGINT) AS cohort_size
FROM x JOIN sizes ON sizes.cohort = x.cohort
GROUP BY x.cohort, x.months_since
