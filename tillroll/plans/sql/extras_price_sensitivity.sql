-- extras_price_sensitivity: reference SQL (DuckDB) for the report of the same name.
WITH x AS (
    SELECT pizza_id, CAST(date_trunc('week', order_time) AS DATE) AS week_start,
           CASE WHEN CAST(order_time AS DATE) < DATE '2025-01-01' THEN 'before' ELSE 'after' END AS period,
           len(list_filter(string_split(coalesce(extras, ''), ','), lambda t: regexp_full_match(trim(t), '[0-9]+'))) > 0 AS has_extras
    FROM customer_orders
)
SELECT x.pizza_id, week_start, period, pizza_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE has_extras) AS lines_with_extras,
       COUNT(*) FILTER (WHERE has_extras) / COUNT(*) AS share
FROM x JOIN pizza_names p ON p.pizza_id = x.pizza_id
GROUP BY x.pizza_id, week_start, period, pizza_name
