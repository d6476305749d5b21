WITH logs AS (
  SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, received_at FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at FROM product_views
), n AS (
  SELECT *, lower(regexp_replace(advertiser_id, '^\s+|\s+$', '', 'g')) AS a, lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS p
  FROM logs
), advertisers AS (
  SELECT a, advertiser_id AS spelling FROM n WHERE a IS NOT NULL GROUP BY a, advertiser_id
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, advertiser_id) = 1
), products AS (
  SELECT a, p, product_id AS spelling FROM n WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY a, p, product_id
  QUALIFY row_number() OVER (PARTITION BY a, p ORDER BY count(*) DESC, product_id) = 1
)
SELECT DISTINCT log, advertisers.spelling AS advertiser_id, coalesce(products.spelling, product_id) AS product_id,
       lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type, date, received_at
FROM n LEFT JOIN advertisers USING (a) LEFT JOIN products USING (a, p)
