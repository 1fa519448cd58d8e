-- Saved products with their lowest price now and at the time they were saved.
WITH saved AS (
  SELECT f.user_id, f.product_id, p.name AS product_name, min(f.created_at) AS saved_at
  FROM user_favorites f JOIN users u ON u.id = f.user_id AND u.deleted_at IS NULL
  JOIN products p ON p.id = f.product_id AND p.deleted_at IS NULL
  WHERE f.deleted_at IS NULL GROUP BY ALL),
log AS (
  SELECT * FROM price_histories
  WHERE deleted_at IS NULL AND created_at IS NOT NULL AND previous_price IS NOT NULL AND new_price IS NOT NULL),
priced AS (
  SELECT s.*, v.price, v.stock_count, CASE WHEN saved_at IS NOT NULL THEN coalesce(
    (SELECT arg_max(new_price, (l.created_at, l.id)) FROM log l WHERE l.variant_id = v.id AND l.created_at <= s.saved_at),
    (SELECT arg_min(previous_price, (l.created_at, l.id)) FROM log l WHERE l.variant_id = v.id AND l.created_at > s.saved_at),
    v.price) END AS old_price
  FROM saved s LEFT JOIN variants v ON v.product_id = s.product_id AND v.deleted_at IS NULL),
lowest AS (
  SELECT user_id, product_id, product_name, saved_at, coalesce(bool_or(stock_count > 0), false) AS in_stock,
         min(price) AS price_now, min(old_price) AS price_then
  FROM priced GROUP BY ALL)
SELECT *, CASE WHEN price_now IS NULL OR price_then IS NULL THEN NULL WHEN price_then = 0 THEN 0
               ELSE (price_now - price_then) / price_then * 100 END AS change_percent
FROM lowest
