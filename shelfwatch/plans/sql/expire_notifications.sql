-- Live notifications more than 30 days old at the snapshot time.
SELECT id, user_id, delivered_at, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS deleted_at
FROM notifications WHERE deleted_at IS NULL AND delivered_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY
