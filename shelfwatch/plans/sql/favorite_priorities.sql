-- Priority 10 for every live product that a live favorite names.
SELECT DISTINCT p.external_id, CAST(10 AS BIGINT) AS priority
FROM products p
WHERE p.deleted_at IS NULL AND p.id IN (SELECT product_id FROM user_favorites WHERE deleted_at IS NULL)
