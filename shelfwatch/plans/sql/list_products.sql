-- First page (20 rows by id) of live products, with the total.
WITH f AS (SELECT id, external_id, name, is_active, category_id, brand_id FROM products WHERE deleted_at IS NULL)
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, external_id, name, is_active,
       category_id, brand_id, (SELECT count(*) FROM f) AS total
FROM (SELECT * FROM f ORDER BY id LIMIT 20) page
