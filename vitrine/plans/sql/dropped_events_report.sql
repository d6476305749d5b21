WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, NULL::VARCHAR, date, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END FROM product_views
)
SELECT log,
  CASE WHEN advertiser_id IS NULL THEN 'null_advertiser'
       WHEN advertiser_id NOT IN (SELECT advertiser_id FROM listed) THEN 'inactive_advertiser'
       WHEN date IS NULL THEN 'null_date'
       WHEN d IS NULL THEN 'bad_date'
       WHEN d > DATE '2024-12-15' THEN 'after_run_date'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN log = 'ads_views' AND (type IS NULL OR type NOT IN ('click', 'impression')) THEN 'other_type'
       ELSE 'counted' END AS reason,
  count(*)::BIGINT AS rows
FROM e GROUP BY ALL
