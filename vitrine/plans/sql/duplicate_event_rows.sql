SELECT log, advertiser_id, product_id, type, date, received_at, count(*)::BIGINT AS copies FROM (
  SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, received_at FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, NULL::VARCHAR, date, received_at FROM product_views
) GROUP BY ALL HAVING count(*) > 1
