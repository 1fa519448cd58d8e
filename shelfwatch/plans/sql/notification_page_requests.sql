-- Each logged inbox-list request answered with its page of the user's live notifications.
WITH r AS (SELECT DISTINCT request_id, query FROM api_requests
           WHERE method = 'GET' AND path = '/api/v1/notifications'),
q AS (SELECT request_id,
             regexp_extract(coalesce(query, ''), '(?:^|&)user_id=([^&]*)', 1) AS u,
             regexp_extract(coalesce(query, ''), '(?:^|&)page=([^&]*)', 1) AS pg,
             regexp_extract(coalesce(query, ''), '(?:^|&)limit=([^&]*)', 1) AS lm
      FROM r),
p AS (SELECT request_id,
             CASE WHEN regexp_matches(u, '^[0-9]{1,10}$') AND TRY_CAST(u AS BIGINT) <= 4294967295
                  THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_matches(pg, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(pg AS BIGINT) ELSE 0 END AS page0,
             CASE WHEN regexp_matches(lm, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(lm AS BIGINT) ELSE 0 END AS limit0
      FROM q),
pp AS (SELECT request_id, user_id,
              CASE WHEN page0 <= 0 THEN 1 ELSE least(page0, 1000000000000) END AS page,
              CASE WHEN limit0 <= 0 OR limit0 > 100 THEN 20 ELSE limit0 END AS lim
       FROM p WHERE user_id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY delivered_at DESC NULLS LAST, id DESC) AS position,
             count(*) OVER (PARTITION BY user_id) AS total
      FROM notifications WHERE deleted_at IS NULL)
SELECT pp.request_id, pp.user_id, pp.page, pp.lim AS "limit", CAST(l.position AS INTEGER) AS position, l.id,
       l.product_id, l.message, l.is_read, l.delivered_at, l.total
FROM pp JOIN l ON l.user_id = pp.user_id
WHERE l.position > (pp.page - 1) * pp.lim AND l.position <= (pp.page - 1) * pp.lim + pp.lim
