WITH v AS (
  SELECT advertiser_id, product_id, views,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS position
  FROM stored_top_products s
  WHERE date = (SELECT max(date) FROM stored_top_products m WHERE m.advertiser_id = s.advertiser_id)
), c AS (
  SELECT advertiser_id, product_id, ctr,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) AS position
  FROM stored_top_ctr_products s
  WHERE date = (SELECT max(date) FROM stored_top_ctr_products m WHERE m.advertiser_id = s.advertiser_id)
)
SELECT 'TopProducts' AS model, advertiser_id,
       to_json({'recommendations': list({'product_id': product_id, 'views': views} ORDER BY position)})::VARCHAR AS document
FROM v GROUP BY advertiser_id
UNION ALL
SELECT 'TopCTR', advertiser_id,
       to_json({'recommendations': list({'product_id': product_id, 'ctr': ctr} ORDER BY position)})::VARCHAR
FROM c GROUP BY advertiser_id
