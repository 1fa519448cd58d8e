-- Active products with more than 100 marketplace favorites, most first, 100 at most.
SELECT CAST(row_number() OVER (ORDER BY favorite_count DESC, id) AS INTEGER) AS position,
       id, external_id, name, favorite_count
FROM products WHERE is_active AND favorite_count > 100
ORDER BY favorite_count DESC, id LIMIT 100
