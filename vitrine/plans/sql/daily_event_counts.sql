WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS event_day, 1 AS v, 0 AS c, 0 AS i FROM product_views
  UNION ALL
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END, 0, CASE WHEN type = 'click' THEN 1 ELSE 0 END,
         CASE WHEN type = 'impression' THEN 1 ELSE 0 END
  FROM ads_views WHERE type IN ('click', 'impression')
)
SELECT advertiser_id, product_id, event_day, sum(v)::BIGINT AS views, sum(c)::BIGINT AS clicks,
       sum(i)::BIGINT AS impressions
FROM e WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
  AND event_day IS NOT NULL
GROUP BY ALL
