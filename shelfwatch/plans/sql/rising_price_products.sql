-- Products whose all-time mean percent change exceeds 5, first 100 by id.
SELECT a.product_id, p.external_id, p.name, a.avg_change
FROM (SELECT product_id, avg(change_percent) AS avg_change FROM price_histories GROUP BY product_id
      HAVING avg(change_percent) > 5) a
JOIN products p ON p.id = a.product_id
ORDER BY a.product_id LIMIT 100
