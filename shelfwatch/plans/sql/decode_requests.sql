-- Route, id segment and body check of each logged request.
WITH r AS (SELECT DISTINCT request_id, received_at, method, path, body FROM api_requests)
SELECT request_id, received_at,
  CASE
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/analyzer/alerts/price$') THEN 'create_alert'
    WHEN method = 'DELETE' AND regexp_matches(path, '^/api/v1/analyzer/alerts/price/[^/]+$') THEN 'delete_alert'
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/products/[^/]+/priority$') THEN 'set_priority'
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/crawl/category/[^/]+$') THEN 'crawl_category'
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/crawl/product/[^/]+$') THEN 'crawl_product'
    WHEN method = 'PUT' AND path = '/api/v1/notifications/read-all' THEN 'mark_all_read'
    WHEN method = 'PUT' AND regexp_matches(path, '^/api/v1/notifications/[^/]+/read$') THEN 'mark_read'
    WHEN method = 'GET' AND path = '/api/v1/notifications' THEN 'list_notifications'
    WHEN method = 'GET' AND path = '/api/v1/notifications/unread' THEN 'unread_notifications'
    WHEN method = 'GET' AND path = '/api/v1/crawler/products' THEN 'list_products'
    WHEN method = 'GET' AND path = '/api/v1/analyzer/trends/prices' THEN 'price_trends'
    WHEN method = 'GET' AND path = '/api/v1/analyzer/trends/stock' THEN 'stock_trends'
    WHEN method = 'GET' AND regexp_matches(path, '^/api/v1/analyzer/history/prices/[^/]+$') THEN 'price_history'
    ELSE 'unknown' END AS route,
  CASE
    WHEN method = 'DELETE' AND regexp_matches(path, '^/api/v1/analyzer/alerts/price/[^/]+$')
      THEN regexp_extract(path, '^/api/v1/analyzer/alerts/price/([^/]+)$', 1)
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/products/[^/]+/priority$')
      THEN regexp_extract(path, '^/api/v1/crawler/products/([^/]+)/priority$', 1)
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/crawl/category/[^/]+$')
      THEN regexp_extract(path, '^/api/v1/crawler/crawl/category/([^/]+)$', 1)
    WHEN method = 'POST' AND regexp_matches(path, '^/api/v1/crawler/crawl/product/[^/]+$')
      THEN regexp_extract(path, '^/api/v1/crawler/crawl/product/([^/]+)$', 1)
    WHEN method = 'PUT' AND path = '/api/v1/notifications/read-all' THEN NULL
    WHEN method = 'PUT' AND regexp_matches(path, '^/api/v1/notifications/[^/]+/read$')
      THEN regexp_extract(path, '^/api/v1/notifications/([^/]+)/read$', 1)
    WHEN method = 'GET' AND regexp_matches(path, '^/api/v1/analyzer/history/prices/[^/]+$')
      THEN regexp_extract(path, '^/api/v1/analyzer/history/prices/([^/]+)$', 1)
  END AS target,
  body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS body_ok
FROM r
