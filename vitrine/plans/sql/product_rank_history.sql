WITH s AS (
  SELECT 'TopProducts' AS model, advertiser_id, product_id, date, max(views)::DOUBLE AS metric
  FROM stored_top_products GROUP BY ALL
  UNION ALL
  SELECT 'TopCTR', advertiser_id, product_id, date, max(ctr) FROM stored_top_ctr_products GROUP BY ALL
)
SELECT model, advertiser_id, product_id, date,
       row_number() OVER (PARTITION BY model, advertiser_id, date ORDER BY metric DESC, product_id)::INT AS position
FROM s
