-- load_loyalty_tables: reference SQL (DuckDB) for the report of the same name.
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
FROM purchases p JOIN menu m ON m.product_id = p.product_id
