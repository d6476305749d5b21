WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT 'ads_views' AS log, advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END FROM product_views
), k AS (
  SELECT * FROM e WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL AND d IS NOT NULL
)
SELECT advertiser_id, product_id, min(d) AS first_day,
       CASE WHEN min(d) FILTER (WHERE log = 'product_views') = min(d) THEN 'product_views' ELSE 'ads_views' END AS first_log,
       count(*)::BIGINT AS events
FROM k GROUP BY ALL
