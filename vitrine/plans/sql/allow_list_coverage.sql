SELECT l.advertiser_id,
  (SELECT count(*) FROM ads_views a WHERE a.advertiser_id = l.advertiser_id)::BIGINT AS ad_events,
  (SELECT count(*) FROM product_views v WHERE v.advertiser_id = l.advertiser_id)::BIGINT AS product_view_events
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) l
