-- extra_pair_cooccurrence: reference SQL (DuckDB) for the report of the same name.
WITH x AS (SELECT ROW_NUMBER() OVER () AS rid, list_transform(list_filter(list_transform(string_split(COALESCE(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS ad FROM customer_orders),
u AS (SELECT DISTINCT rid, tid FROM (SELECT rid, UNNEST(ad) AS tid FROM x)),
k AS (SELECT u.rid, u.tid, pt.topping_name FROM u JOIN pizza_toppings pt ON pt.topping_id = u.tid)
SELECT a.tid AS topping_a, b.tid AS topping_b, a.topping_name AS name_a, b.topping_name AS name_b,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM k a JOIN k b ON a.rid = b.rid AND a.tid < b.tid
GROUP BY 1, 2, 3, 4
