-- Unread count of every live user.
SELECT u.id AS user_id, coalesce(c.n, 0) AS unread
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS n FROM notifications WHERE deleted_at IS NULL AND NOT is_read
           GROUP BY user_id) c ON c.user_id = u.id
WHERE u.deleted_at IS NULL
