WITH s AS (
  SELECT 'TopProducts' AS model, advertiser_id, date, product_id, views::DOUBLE AS metric FROM stored_top_products
  UNION ALL SELECT 'TopCTR', advertiser_id, date, product_id, ctr FROM stored_top_ctr_products
)
SELECT model, advertiser_id, date, product_id, metric FROM (
  SELECT *, row_number() OVER (PARTITION BY model, advertiser_id, date ORDER BY metric DESC, product_id) AS rn FROM s
) WHERE rn = 1
