-- Five products with the most favorite rows, deleted rows included.
WITH c AS (SELECT product_id, count(*) AS favorites FROM user_favorites GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY c.favorites DESC, c.product_id) AS INTEGER) AS position,
       c.product_id, p.name, c.favorites
FROM c JOIN products p ON p.id = c.product_id
ORDER BY c.favorites DESC, c.product_id
LIMIT 5
