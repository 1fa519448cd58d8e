-- Products whose all-time mean stock change is below -10, first 100 by id.
SELECT a.product_id, p.external_id, p.name, a.avg_change
FROM (SELECT product_id, avg(CAST(change_quantity AS DOUBLE)) AS avg_change FROM stock_histories
      GROUP BY product_id HAVING avg(CAST(change_quantity AS DOUBLE)) < -10) a
JOIN products p ON p.id = a.product_id
ORDER BY a.product_id LIMIT 100
