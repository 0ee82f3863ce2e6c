-- best_selling_item: reference SQL (DuckDB) for the report of the same name.
SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS most_purchased_item
FROM purchases p JOIN menu m ON m.product_id = p.product_id
GROUP BY m.product_name
ORDER BY most_purchased_item DESC, m.product_name ASC
LIMIT 1
