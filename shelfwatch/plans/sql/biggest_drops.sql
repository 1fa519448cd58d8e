-- The five most negative changes of the last 24 hours, deleted rows included.
SELECT CAST(row_number() OVER (ORDER BY h.change_percent NULLS LAST, h.id) AS INTEGER) AS position,
       h.product_id, p.name AS product_name, h.variant_id, h.previous_price, h.new_price, h.change_percent
FROM price_histories h JOIN products p ON p.id = h.product_id
WHERE h.created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY h.change_percent NULLS LAST, h.id
LIMIT 5
