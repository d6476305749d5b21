WITH p AS (
  SELECT DISTINCT 'TopProducts' AS model, advertiser_id, date, product_id FROM stored_top_products
  UNION SELECT DISTINCT 'TopCTR', advertiser_id, date, product_id FROM stored_top_ctr_products
), d AS (
  SELECT model, advertiser_id, date,
         lag(date) OVER (PARTITION BY model, advertiser_id ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT model, advertiser_id, date FROM p)
)
SELECT d.model, d.advertiser_id, d.date, d.prev_date, p.product_id, 'entered' AS change
FROM d JOIN p ON p.model = d.model AND p.advertiser_id = d.advertiser_id AND p.date = d.date
WHERE d.prev_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.model = d.model AND q.advertiser_id = d.advertiser_id AND q.date = d.prev_date AND q.product_id = p.product_id)
UNION ALL
SELECT d.model, d.advertiser_id, d.date, d.prev_date, p.product_id, 'left'
FROM d JOIN p ON p.model = d.model AND p.advertiser_id = d.advertiser_id AND p.date = d.prev_date
WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.model = d.model AND q.advertiser_id = d.advertiser_id AND q.date = d.date AND q.product_id = p.product_id)
