WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
v AS (
  SELECT advertiser_id, count(*) AS events FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
    AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END) <= DATE '2024-12-15'
  GROUP BY ALL
), a AS (
  SELECT advertiser_id, count(*) AS events FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
    AND type IN ('click', 'impression') AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END) <= DATE '2024-12-15'
  GROUP BY ALL
)
SELECT 'TopProducts' AS model, advertiser_id, events::BIGINT AS events FROM v
WHERE advertiser_id NOT IN (SELECT advertiser_id FROM stored_top_products)
UNION ALL
SELECT 'TopCTR', advertiser_id, events::BIGINT FROM a
WHERE advertiser_id NOT IN (SELECT advertiser_id FROM stored_top_ctr_products)
