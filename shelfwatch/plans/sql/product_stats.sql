-- Live product counts at the snapshot time.
SELECT count(*) AS total,
       count(*) FILTER (WHERE is_active) AS active,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR) AS new,
       count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR AND updated_at <> created_at) AS updated
FROM products WHERE deleted_at IS NULL
