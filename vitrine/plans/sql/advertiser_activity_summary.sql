WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d, 1 AS v, 0 AS c, 0 AS i FROM product_views
  UNION ALL
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END, 0, (type = 'click')::INT, (type = 'impression')::INT
  FROM ads_views WHERE type IN ('click', 'impression')
), k AS (
  SELECT * FROM e WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
    AND d <= DATE '2024-12-15'
), s AS (
  SELECT advertiser_id, count(DISTINCT product_id) AS products, sum(v) AS views, sum(c) AS clicks,
         sum(i) AS impressions, min(d) AS first_day, max(d) AS last_day
  FROM k GROUP BY ALL
)
SELECT l.advertiser_id, coalesce(products, 0)::BIGINT AS products, coalesce(views, 0)::BIGINT AS views,
       coalesce(clicks, 0)::BIGINT AS clicks, coalesce(impressions, 0)::BIGINT AS impressions,
       CASE WHEN coalesce(impressions, 0) > 0 THEN clicks::DOUBLE / impressions END AS ctr, first_day, last_day
FROM listed l LEFT JOIN s USING (advertiser_id)
