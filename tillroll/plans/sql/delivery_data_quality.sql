-- delivery_data_quality: reference SQL (DuckDB) for the report of the same name.
SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k = 'sql_null') AS BIGINT) AS sql_null,
       CAST(COUNT(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS sentinel,
       CAST(COUNT(*) FILTER (WHERE k = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE k = 'bad') AS BIGINT) AS bad,
       CAST(COUNT(*) FILTER (WHERE k = 'ok') AS BIGINT) AS ok
FROM (SELECT CASE WHEN exclusions IS NULL THEN 'sql_null' WHEN exclusions IN ('null', 'NaN') THEN 'sentinel' WHEN regexp_full_match(exclusions, '\s*') THEN 'blank' WHEN regexp_full_match(exclusions, '\s*[0-9]+\s*(,\s*[0-9]+\s*)*') THEN 'ok' ELSE 'bad' END AS k FROM customer_orders)
UNION ALL
SELECT 'customer_orders' AS table_name, 'extras' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k = 'sql_null') AS BIGINT) AS sql_null,
       CAST(COUNT(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS sentinel,
       CAST(COUNT(*) FILTER (WHERE k = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE k = 'bad') AS BIGINT) AS bad,
       CAST(COUNT(*) FILTER (WHERE k = 'ok') AS BIGINT) AS ok
FROM (SELECT CASE WHEN extras IS NULL THEN 'sql_null' WHEN extras IN ('null', 'NaN') THEN 'sentinel' WHEN regexp_full_match(extras, '\s*') THEN 'blank' WHEN regexp_full_match(extras, '\s*[0-9]+\s*(,\s*[0-9]+\s*)*') THEN 'ok' ELSE 'bad' END AS k FROM customer_orders)
UNION ALL
SELECT 'runner_orders' AS table_name, 'pickup_time' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k = 'sql_null') AS BIGINT) AS sql_null,
       CAST(COUNT(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS sentinel,
       CAST(COUNT(*) FILTER (WHERE k = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE k = 'bad') AS BIGINT) AS bad,
       CAST(COUNT(*) FILTER (WHERE k = 'ok') AS BIGINT) AS ok
FROM (SELECT CASE WHEN pickup_time IS NULL THEN 'sql_null' WHEN pickup_time IN ('null', 'NaN') THEN 'sentinel' WHEN regexp_full_match(pickup_time, '\s*') THEN 'blank' WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ok' ELSE 'bad' END AS k FROM runner_orders)
UNION ALL
SELECT 'runner_orders' AS table_name, 'distance' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k = 'sql_null') AS BIGINT) AS sql_null,
       CAST(COUNT(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS sentinel,
       CAST(COUNT(*) FILTER (WHERE k = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE k = 'bad') AS BIGINT) AS bad,
       CAST(COUNT(*) FILTER (WHERE k = 'ok') AS BIGINT) AS ok
FROM (SELECT CASE WHEN distance IS NULL THEN 'sql_null' WHEN distance IN ('null', 'NaN') THEN 'sentinel' WHEN regexp_full_match(distance, '\s*') THEN 'blank' WHEN regexp_full_match(distance, '\s*[0-9]+(\.[0-9]+)?\s*(km)?\s*') THEN 'ok' ELSE 'bad' END AS k FROM runner_orders)
UNION ALL
SELECT 'runner_orders' AS table_name, 'duration' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k = 'sql_null') AS BIGINT) AS sql_null,
       CAST(COUNT(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS sentinel,
       CAST(COUNT(*) FILTER (WHERE k = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE k = 'bad') AS BIGINT) AS bad,
       CAST(COUNT(*) FILTER (WHERE k = 'ok') AS BIGINT) AS ok
FROM (SELECT CASE WHEN duration IS NULL THEN 'sql_null' WHEN duration IN ('null', 'NaN') THEN 'sentinel' WHEN regexp_full_match(duration, '\s*') THEN 'blank' WHEN regexp_full_match(duration, '\s*[0-9]+\s*(minutes|minute|mins|min)?\s*') THEN 'ok' ELSE 'bad' END AS k FROM runner_orders)
