-- The periodic analysis: five result sets, each with its own order and limit.
(SELECT 'rising_price' AS kind, a.product_id, p.external_id
 FROM (SELECT product_id FROM price_histories GROUP BY product_id HAVING avg(change_percent) > 5) a
 JOIN products p ON p.id = a.product_id ORDER BY a.product_id LIMIT 100)
UNION ALL
(SELECT 'falling_stock', a.product_id, p.external_id
 FROM (SELECT product_id FROM stock_histories GROUP BY product_id
       HAVING avg(CAST(change_quantity AS DOUBLE)) < -10) a
 JOIN products p ON p.id = a.product_id ORDER BY a.product_id LIMIT 100)
UNION ALL
(SELECT 'price_drop', id, external_id FROM products
 WHERE id IN (SELECT product_id FROM price_histories
              WHERE change_percent < -30 AND created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR)
 ORDER BY id LIMIT 100)
UNION ALL
(SELECT 'stock_spike', id, external_id FROM products
 WHERE id IN (SELECT product_id FROM stock_histories
              WHERE change_quantity > 100 AND created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR)
 ORDER BY id LIMIT 100)
UNION ALL
(SELECT 'trending', id, external_id FROM products WHERE is_active AND favorite_count > 100
 ORDER BY favorite_count DESC, id LIMIT 100)
