WITH s AS (
  SELECT 'TopProducts' AS model, advertiser_id, date FROM stored_top_products
  UNION ALL SELECT 'TopCTR', advertiser_id, date FROM stored_top_ctr_products
), tb AS (
  SELECT model, min(date) AS lo, max(date) AS hi FROM s GROUP BY model
), tgap AS (
  SELECT model, d::DATE AS date FROM tb, generate_series(lo, hi, INTERVAL 1 DAY) g(d)
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.model = tb.model AND s.date = d::DATE)
), ab AS (
  SELECT model, advertiser_id, min(date) AS lo, max(date) AS hi FROM s GROUP BY model, advertiser_id
), agap AS (
  SELECT model, advertiser_id, d::DATE AS date FROM ab, generate_series(lo, hi, INTERVAL 1 DAY) g(d)
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.model = ab.model AND s.advertiser_id = ab.advertiser_id AND s.date = d::DATE)
    AND NOT EXISTS (SELECT 1 FROM tgap WHERE tgap.model = ab.model AND tgap.date = d::DATE)
)
SELECT model, 'table' AS scope, NULL::VARCHAR AS advertiser_id, date FROM tgap
UNION ALL SELECT model, 'advertiser', advertiser_id, date FROM agap
