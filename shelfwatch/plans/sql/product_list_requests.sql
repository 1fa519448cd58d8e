-- Each logged product-list request answered with its page of live products by id, with the filtered total.
WITH r AS (SELECT DISTINCT request_id, query FROM api_requests
           WHERE method = 'GET' AND path = '/api/v1/crawler/products'),
q AS (SELECT request_id,
             regexp_extract(coalesce(query, ''), '(?:^|&)category=([^&]*)', 1) AS c,
             regexp_extract(coalesce(query, ''), '(?:^|&)brand=([^&]*)', 1) AS b,
             regexp_extract(coalesce(query, ''), '(?:^|&)active=([^&]*)', 1) AS a,
             regexp_extract(coalesce(query, ''), '(?:^|&)page=([^&]*)', 1) AS pg,
             regexp_extract(coalesce(query, ''), '(?:^|&)limit=([^&]*)', 1) AS lm
      FROM r),
p AS (SELECT request_id, c, b, a,
             CASE WHEN regexp_matches(c, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(c AS BIGINT) END AS cat,
             CASE WHEN regexp_matches(b, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(b AS BIGINT) END AS brand,
             CASE WHEN regexp_matches(pg, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(pg AS BIGINT) ELSE 0 END AS page0,
             CASE WHEN regexp_matches(lm, '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(lm AS BIGINT) ELSE 0 END AS limit0
      FROM q),
pp AS (SELECT request_id, c, b, a, cat, brand,
              CASE WHEN page0 <= 0 THEN 1 ELSE least(page0, 1000000000000) END AS page,
              CASE WHEN limit0 <= 0 OR limit0 > 100 THEN 20 ELSE limit0 END AS lim
       FROM p WHERE (c = '' OR cat IS NOT NULL) AND (b = '' OR brand IS NOT NULL)),
m AS (SELECT pp.request_id, pp.page, pp.lim, x.id, x.external_id, x.name, x.is_active, x.category_id, x.brand_id,
             row_number() OVER (PARTITION BY pp.request_id ORDER BY x.id) AS position,
             count(*) OVER (PARTITION BY pp.request_id) AS total
      FROM pp JOIN (SELECT * FROM products WHERE deleted_at IS NULL) x
        ON (pp.c = '' OR x.category_id = pp.cat) AND (pp.b = '' OR x.brand_id = pp.brand)
       AND (pp.a = '' OR x.is_active = (pp.a = 'true')))
SELECT request_id, page, lim AS "limit", CAST(position AS INTEGER) AS position, id, external_id, name, is_active,
       category_id, brand_id, total
FROM m WHERE position > (page - 1) * lim AND position <= page * lim
