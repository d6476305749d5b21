WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
k AS (
  SELECT advertiser_id, type, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS event_day FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
    AND type IN ('click', 'impression')
), s AS (
  SELECT advertiser_id, event_day, count(*) FILTER (WHERE type = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE type = 'impression')::BIGINT AS impressions
  FROM k WHERE event_day IS NOT NULL GROUP BY ALL
)
SELECT advertiser_id, event_day, clicks, impressions,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS ctr
FROM s
