-- Status of each mark-as-read request.
WITH r AS (SELECT DISTINCT request_id, regexp_extract(path, '^/api/v1/notifications/([^/]+)/read$', 1) AS seg
           FROM api_requests WHERE method = 'PUT' AND regexp_matches(path, '^/api/v1/notifications/[^/]+/read$')),
     x AS (SELECT request_id,
                  CASE WHEN regexp_matches(seg, '^[0-9]{1,18}$') THEN TRY_CAST(seg AS BIGINT) END AS notification_id
           FROM r)
SELECT request_id, notification_id,
       CASE WHEN notification_id IS NULL THEN 'invalid'
            WHEN notification_id IN (SELECT id FROM notifications WHERE deleted_at IS NULL) THEN 'found'
            ELSE 'not_found' END AS status
FROM x
