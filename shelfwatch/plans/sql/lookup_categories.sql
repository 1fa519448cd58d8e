-- Every category id a listing asked for, with its live category if any.
SELECT r.requested_id, c.id IS NOT NULL AS found, c.id, c.name, c.level
FROM (SELECT DISTINCT request_id AS requested_id FROM catalog_pages WHERE request_id <> 'categories') r
LEFT JOIN (SELECT * FROM categories WHERE deleted_at IS NULL) c ON c.external_id = r.requested_id
