-- First page (20) of every user's live notifications, newest first, with totals.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY delivered_at DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM notifications WHERE deleted_at IS NULL)
SELECT user_id, CAST(rn AS INTEGER) AS position, id, product_id, message, is_read, delivered_at, total
FROM l WHERE rn <= 20
