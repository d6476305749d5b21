WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
a AS (SELECT advertiser_id, product_id, type, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS event_day FROM ads_views)
SELECT advertiser_id, product_id,
       count(*) FILTER (WHERE type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE type = 'impression')::BIGINT AS impressions
FROM a WHERE advertiser_id IN (SELECT advertiser_id FROM listed)
  AND product_id IS NOT NULL AND event_day <= DATE '2024-12-15' AND type IN ('click', 'impression')
GROUP BY ALL
