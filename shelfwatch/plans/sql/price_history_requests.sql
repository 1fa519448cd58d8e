-- Each logged price-history request answered with every live change of its product.
WITH r AS (SELECT DISTINCT request_id,
                  regexp_extract(path, '^/api/v1/analyzer/history/prices/([^/]+)$', 1) AS seg
           FROM api_requests
           WHERE method = 'GET' AND regexp_matches(path, '^/api/v1/analyzer/history/prices/[^/]+$')),
a AS (SELECT request_id, TRY_CAST(seg AS BIGINT) AS product_id FROM r
      WHERE regexp_matches(seg, '^[0-9]{1,10}$') AND TRY_CAST(seg AS BIGINT) <= 4294967295),
h AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS position
      FROM price_histories WHERE deleted_at IS NULL)
SELECT a.request_id, a.product_id, CAST(h.position AS INTEGER) AS position, h.id, h.created_at, h.variant_id,
       h.previous_price, h.new_price, h.change_percent
FROM a JOIN h ON h.product_id = a.product_id
