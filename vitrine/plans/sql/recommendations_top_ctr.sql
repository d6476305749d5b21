SELECT advertiser_id,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id)::INT AS position,
       product_id, ctr, date
FROM stored_top_ctr_products s
WHERE date = (SELECT max(date) FROM stored_top_ctr_products m WHERE m.advertiser_id = s.advertiser_id)
