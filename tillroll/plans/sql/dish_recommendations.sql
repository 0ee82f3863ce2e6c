-- dish_recommendations: reference SQL (DuckDB) for the report of the same name.
WITH b AS (SELECT DISTINCT customer_id, lower(trim(product_name)) AS dish FROM purchases JOIN menu USING (product_id)),
n AS (SELECT dish, COUNT(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.dish AS e, y.dish AS d, COUNT(*) AS c FROM b x JOIN b y USING (customer_id) GROUP BY 1, 2),
s AS (
    SELECT c.customer_id, n.dish, SUM(COALESCE(pairs.c, 0) / h.n) AS score
    FROM (SELECT DISTINCT customer_id FROM b) c CROSS JOIN n
    JOIN b ON b.customer_id = c.customer_id JOIN n h ON h.dish = b.dish
    LEFT JOIN pairs ON pairs.e = b.dish AND pairs.d = n.dish
    WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.customer_id = c.customer_id AND o.dish = n.dish) GROUP BY 1, 2
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ROUND(score, 9) DESC, dish) AS position FROM s)
SELECT customer_id, position, dish, score FROM r WHERE position <= 3
