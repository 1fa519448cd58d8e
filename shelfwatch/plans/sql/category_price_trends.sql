-- Price changes of the last 30 days per category, with all categories below it.
WITH RECURSIVE live AS (SELECT * FROM categories WHERE deleted_at IS NULL),
above(id, top) AS (
  SELECT id, id FROM live
  UNION SELECT a.id, p.id FROM above a JOIN live c ON c.id = a.top JOIN live p ON p.id = c.parent_id),
moves AS (SELECT * FROM price_histories WHERE deleted_at IS NULL AND created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY)
SELECT c.external_id, c.name, count(DISTINCT p.id) AS products, count(m.id) AS changes,
       count(*) FILTER (WHERE m.change_percent > 0) AS increases, count(*) FILTER (WHERE m.change_percent < 0) AS decreases,
       avg(m.change_percent) AS avg_change
FROM live c LEFT JOIN above a ON a.top = c.id
LEFT JOIN products p ON p.category_id = a.id AND p.deleted_at IS NULL
LEFT JOIN moves m ON m.product_id = p.id
GROUP BY c.id, c.external_id, c.name
