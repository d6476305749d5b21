WITH v AS (
  SELECT DISTINCT advertiser_id, product_id FROM stored_top_products s
  WHERE date = (SELECT max(date) FROM stored_top_products m WHERE m.advertiser_id = s.advertiser_id)
), c AS (
  SELECT DISTINCT advertiser_id, product_id FROM stored_top_ctr_products s
  WHERE date = (SELECT max(date) FROM stored_top_ctr_products m WHERE m.advertiser_id = s.advertiser_id)
), a AS (
  SELECT DISTINCT advertiser_id FROM v WHERE advertiser_id IN (SELECT advertiser_id FROM c)
)
SELECT a.advertiser_id,
  (SELECT count(*) FROM v WHERE v.advertiser_id = a.advertiser_id)::BIGINT AS views_products,
  (SELECT count(*) FROM c WHERE c.advertiser_id = a.advertiser_id)::BIGINT AS ctr_products,
  (SELECT count(*) FROM v JOIN c USING (advertiser_id, product_id) WHERE v.advertiser_id = a.advertiser_id)::BIGINT AS shared,
  coalesce((SELECT list_sort(list(v.product_id)) FROM v JOIN c USING (advertiser_id, product_id) WHERE v.advertiser_id = a.advertiser_id), []) AS shared_products
FROM a
