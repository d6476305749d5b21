SELECT 'TopProducts' AS model, date, count(DISTINCT advertiser_id)::BIGINT AS advertisers, count(*)::BIGINT AS rows
FROM stored_top_products GROUP BY date
UNION ALL
SELECT 'TopCTR', date, count(DISTINCT advertiser_id)::BIGINT, count(*)::BIGINT FROM stored_top_ctr_products GROUP BY date
