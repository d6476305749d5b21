WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, received_at, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS event_day FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, NULL::VARCHAR, date, received_at, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END FROM product_views
)
SELECT log, advertiser_id, product_id, type, date, received_at, event_day
FROM e WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND event_day <= DATE '2024-12-15'
