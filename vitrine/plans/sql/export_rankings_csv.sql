SELECT 'TopProducts' AS model, advertiser_id, product_id, views, NULL::BIGINT AS clicks, NULL::BIGINT AS impressions,
       NULL::DOUBLE AS ctr, date FROM stored_top_products
UNION ALL
SELECT 'TopCTR', advertiser_id, product_id, NULL::BIGINT, clicks, impressions, ctr, date FROM stored_top_ctr_products
