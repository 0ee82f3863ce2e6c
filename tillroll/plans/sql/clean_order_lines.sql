-- clean_order_lines: reference SQL (DuckDB) for the report of the same name.
SELECT order_id, customer_id, pizza_id, order_time, exclusions AS exclusions_raw, extras AS extras_raw,
       list_transform(list_filter(list_transform(string_split(COALESCE(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS exclusion_ids, list_transform(list_filter(list_transform(string_split(COALESCE(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS extra_ids
FROM customer_orders
