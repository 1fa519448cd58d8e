-- Products with a drop steeper than 30 percent in the last 24 hours, first 100 by id.
SELECT id AS product_id, external_id, name FROM products
WHERE id IN (SELECT product_id FROM price_histories
             WHERE change_percent < -30 AND created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR)
ORDER BY id LIMIT 100
