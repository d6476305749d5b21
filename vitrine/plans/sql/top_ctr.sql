WITH listed AS (
  SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
), counted AS (
  SELECT a.advertiser_id, a.product_id, a.type
  FROM ads_views a JOIN listed l ON a.advertiser_id = l.advertiser_id
  WHERE a.product_id IS NOT NULL
    AND regexp_full_match(a.date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND try_strptime(substr(a.date, 1, 10), '%Y-%m-%d')::DATE <= DATE '2024-12-15'
), pairs AS (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM counted GROUP BY ALL
), ranked AS (
  SELECT *, clicks::DOUBLE / impressions AS ctr,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY clicks::DOUBLE / impressions DESC, product_id) AS rn
  FROM pairs WHERE clicks >= 1 AND impressions >= 1
)
SELECT advertiser_id, product_id, clicks::BIGINT AS clicks, impressions::BIGINT AS impressions, ctr,
       DATE '2024-12-15' AS date
FROM ranked WHERE rn <= 20
