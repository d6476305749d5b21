WITH published AS (
  SELECT DISTINCT 'TopProducts' AS model, advertiser_id, product_id, date FROM stored_top_products
  UNION ALL
  SELECT DISTINCT 'TopCTR', advertiser_id, product_id, date FROM stored_top_ctr_products
), e AS (
  SELECT 'TopProducts' AS model, advertiser_id, product_id, date AS text FROM product_views
  UNION ALL
  SELECT 'TopCTR', advertiser_id, product_id, date FROM ads_views WHERE type = 'click'
), o AS (
  SELECT model, advertiser_id, product_id, try_strptime(substr(text, 1, 10), '%Y-%m-%d')::DATE AS day FROM e
  WHERE product_id IS NOT NULL AND regexp_full_match(text, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
), runs AS (
  SELECT model, advertiser_id, date, count(*) AS recommended FROM published GROUP BY ALL
), ahead AS (
  SELECT r.model, r.advertiser_id, r.date, count(*) AS outcomes, count(p.product_id) AS hits
  FROM runs r
  JOIN o ON o.model = r.model AND o.advertiser_id = r.advertiser_id AND o.day BETWEEN r.date + 1 AND r.date + 7
  LEFT JOIN published p ON p.model = r.model AND p.advertiser_id = r.advertiser_id AND p.date = r.date AND p.product_id = o.product_id
  GROUP BY ALL
)
SELECT model, advertiser_id, date, recommended, coalesce(outcomes, 0) AS outcomes, coalesce(hits, 0) AS hits,
       hits::DOUBLE / outcomes AS hit_rate
FROM runs LEFT JOIN ahead USING (model, advertiser_id, date)
