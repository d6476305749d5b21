WITH e AS (
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d, 1 AS v, 0 AS c, 0 AS i FROM product_views
  UNION ALL
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END, 0, (type = 'click')::INT, (type = 'impression')::INT
  FROM ads_views WHERE type IN ('click', 'impression')
), k AS (
  SELECT * FROM e WHERE product_id IS NOT NULL AND d IS NOT NULL
), days AS (
  SELECT g::DATE AS run_date FROM generate_series(DATE '2024-11-29', DATE '2024-12-31', INTERVAL 1 DAY) t(g)
), cum AS (
  SELECT run_date, advertiser_id, product_id, sum(v) AS views, sum(c) AS clicks, sum(i) AS impressions
  FROM days JOIN k ON k.d <= days.run_date
  WHERE EXISTS (SELECT 1 FROM advertiser_ids_history h WHERE h.advertiser_id = k.advertiser_id
                AND h.valid_from <= days.run_date AND (h.valid_to IS NULL OR days.run_date < h.valid_to))
  GROUP BY ALL
), tv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY views DESC, product_id) AS rn
                 FROM cum WHERE views >= 1) WHERE rn <= 20
), tc AS (
  SELECT * FROM (SELECT *, clicks::DOUBLE / impressions AS ctr,
                        row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY clicks::DOUBLE / impressions DESC, product_id) AS rn
                 FROM cum WHERE clicks >= 1 AND impressions >= 1) WHERE rn <= 20
)
SELECT 'TopProducts' AS model, advertiser_id, product_id, views::BIGINT AS views, NULL::BIGINT AS clicks,
       NULL::BIGINT AS impressions, NULL::DOUBLE AS ctr, run_date AS date FROM tv
UNION ALL
SELECT 'TopCTR', advertiser_id, product_id, NULL::BIGINT, clicks::BIGINT, impressions::BIGINT, ctr, run_date FROM tc
