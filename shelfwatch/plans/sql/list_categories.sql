-- Live categories, flat.
SELECT id, external_id, name, description, parent_id, parent_external_id, level, is_active, created_at, updated_at
FROM categories WHERE deleted_at IS NULL
