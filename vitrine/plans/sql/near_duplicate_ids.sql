WITH adv AS (
  SELECT advertiser_id AS raw FROM ads_views UNION ALL SELECT advertiser_id FROM product_views
  UNION ALL SELECT advertiser_id FROM advertiser_ids
), prod AS (
  SELECT advertiser_id, product_id AS raw FROM ads_views UNION ALL SELECT advertiser_id, product_id FROM product_views
)
SELECT 'advertiser' AS kind, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS advertiser_norm,
       NULL::VARCHAR AS product_norm, list_sort(list(DISTINCT raw)) AS spellings, count(*)::BIGINT AS rows
FROM adv WHERE raw IS NOT NULL GROUP BY 2 HAVING count(DISTINCT raw) >= 2
UNION ALL
SELECT 'product', lower(regexp_replace(advertiser_id, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')), list_sort(list(DISTINCT raw)), count(*)::BIGINT
FROM prod WHERE raw IS NOT NULL GROUP BY 2, 3 HAVING count(DISTINCT raw) >= 2
