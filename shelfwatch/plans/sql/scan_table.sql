-- Live products with every stored column but deleted_at.
SELECT id, created_at, updated_at, external_id, name, description, url, is_active, category_id, brand_id,
       seller_id, rating, rating_count, favorite_count, comment_count, last_updated
FROM products WHERE deleted_at IS NULL
