-- promotion_comparison: reference SQL (DuckDB) for the report of the same name.
WITH promotions(promotion, dish, days, cutoff) AS (VALUES
    ('current', 'salmon nigiri set', 7, DATE '2025-01-31'), ('two weeks', 'salmon nigiri set', 14, DATE '2025-01-31'),
    ('curry', 'katsu curry', 7, DATE '2025-01-31'), ('half year', 'salmon nigiri set', 7, DATE '2025-06-30')),
m AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY 1),
p AS (SELECT m.customer_id, join_date, order_date, product_name, price FROM purchases JOIN m USING (customer_id) JOIN menu USING (product_id))
SELECT promotion, COUNT(DISTINCT customer_id) AS members,
       COALESCE(SUM(price * CASE WHEN product_name = dish OR order_date < join_date + days THEN 20 ELSE 10 END), 0)::BIGINT AS points,
       COALESCE(SUM(price * CASE WHEN product_name = dish OR order_date < join_date + days THEN 10 ELSE 0 END), 0)::BIGINT AS extra_points
FROM promotions LEFT JOIN p ON order_date BETWEEN join_date AND cutoff GROUP BY 1
