SELECT 'TopProducts' AS model, advertiser_id, date, count(*)::BIGINT AS rows, count(DISTINCT product_id)::BIGINT AS products
FROM stored_top_products GROUP BY advertiser_id, date HAVING count(*) > 20
UNION ALL
SELECT 'TopCTR', advertiser_id, date, count(*)::BIGINT, count(DISTINCT product_id)::BIGINT
FROM stored_top_ctr_products GROUP BY advertiser_id, date HAVING count(*) > 20
