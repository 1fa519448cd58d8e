-- One 10 percent alert per live favorite row.
SELECT id AS seq, user_id, product_id, CAST(0 AS BIGINT) AS variant_id, CAST(10.0 AS DOUBLE) AS discount_percent,
       CAST(NULL AS TIMESTAMPTZ) AS last_notification
FROM user_favorites WHERE deleted_at IS NULL
