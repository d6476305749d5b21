SELECT 'TopProducts' AS model, advertiser_id, product_id, date, count(*)::BIGINT AS copies,
       count(DISTINCT views) = 1 AS identical
FROM stored_top_products GROUP BY advertiser_id, product_id, date HAVING count(*) > 1
UNION ALL
SELECT 'TopCTR', advertiser_id, product_id, date, count(*)::BIGINT,
       count(DISTINCT (clicks, impressions, ctr)) = 1
FROM stored_top_ctr_products GROUP BY advertiser_id, product_id, date HAVING count(*) > 1
