-- customer_first_items: reference SQL (DuckDB) for the report of the same name.
WITH mp AS (
    SELECT p.customer_id, p.order_date, m.product_name
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
),
first_day AS (SELECT customer_id, MIN(order_date) AS d FROM mp GROUP BY customer_id)
SELECT DISTINCT mp.customer_id, mp.product_name
FROM mp JOIN first_day f ON f.customer_id = mp.customer_id AND f.d = mp.order_date
