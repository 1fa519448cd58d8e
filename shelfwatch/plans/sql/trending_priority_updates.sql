-- A priority-8 message per trending product.
SELECT external_id AS key, external_id AS product_id, CAST(8 AS BIGINT) AS priority
FROM (SELECT external_id FROM products WHERE is_active AND favorite_count > 100
      ORDER BY favorite_count DESC, id LIMIT 100) t
