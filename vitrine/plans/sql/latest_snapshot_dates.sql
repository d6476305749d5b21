WITH ids AS (
  SELECT advertiser_id FROM advertiser_ids UNION SELECT advertiser_id FROM stored_top_products
  UNION SELECT advertiser_id FROM stored_top_ctr_products
)
SELECT i.advertiser_id,
       (SELECT max(date) FROM stored_top_products s WHERE s.advertiser_id = i.advertiser_id) AS latest_top_products,
       (SELECT max(date) FROM stored_top_ctr_products s WHERE s.advertiser_id = i.advertiser_id) AS latest_top_ctr,
       i.advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AS listed
FROM ids i WHERE i.advertiser_id IS NOT NULL
