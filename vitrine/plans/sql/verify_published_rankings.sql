WITH expected AS (
WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
e AS (
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d, 1 AS v, 0 AS c, 0 AS i, received_at FROM product_views
  UNION ALL
  SELECT advertiser_id, product_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END, 0, (type = 'click')::INT, (type = 'impression')::INT, received_at
  FROM ads_views WHERE type IN ('click', 'impression')
), cum AS (
  SELECT advertiser_id, product_id, sum(v) AS views, sum(c) AS clicks, sum(i) AS impressions
  FROM e WHERE advertiser_id IN (SELECT advertiser_id FROM listed) AND product_id IS NOT NULL
    AND d <= DATE '2024-12-15' 
  GROUP BY ALL
), tv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS rn
                 FROM cum WHERE views >= 1) WHERE rn <= 20
), tc AS (
  SELECT * FROM (SELECT *, clicks::DOUBLE / impressions AS ctr,
                        row_number() OVER (PARTITION BY advertiser_id ORDER BY clicks::DOUBLE / impressions DESC, product_id) AS rn
                 FROM cum WHERE clicks >= 1 AND impressions >= 1) WHERE rn <= 20
)
SELECT 'TopProducts' AS model, advertiser_id, product_id, views::BIGINT AS views, NULL::BIGINT AS clicks,
       NULL::BIGINT AS impressions, NULL::DOUBLE AS ctr, DATE '2024-12-15' AS date FROM tv
UNION ALL
SELECT 'TopCTR', advertiser_id, product_id, NULL::BIGINT, clicks::BIGINT, impressions::BIGINT, ctr, DATE '2024-12-15' FROM tc
), stored AS (
  SELECT DISTINCT 'TopProducts' AS model, advertiser_id, product_id, views, NULL::BIGINT AS clicks,
         NULL::BIGINT AS impressions, NULL::DOUBLE AS ctr FROM stored_top_products WHERE date = DATE '2024-12-15'
  UNION
  SELECT DISTINCT 'TopCTR', advertiser_id, product_id, NULL::BIGINT, clicks, impressions, ctr
  FROM stored_top_ctr_products WHERE date = DATE '2024-12-15'
), j AS (
  SELECT coalesce(s.model, e.model) AS model, coalesce(s.advertiser_id, e.advertiser_id) AS advertiser_id,
         coalesce(s.product_id, e.product_id) AS product_id,
         s.model IS NOT NULL AS has_s, e.model IS NOT NULL AS has_e,
         CASE WHEN coalesce(s.model, e.model) = 'TopProducts' THEN s.views::DOUBLE ELSE s.ctr END AS sm,
         CASE WHEN coalesce(s.model, e.model) = 'TopProducts' THEN e.views::DOUBLE ELSE e.ctr END AS em,
         CASE WHEN coalesce(s.model, e.model) = 'TopProducts' THEN s.views IS DISTINCT FROM e.views
              ELSE s.clicks IS DISTINCT FROM e.clicks OR s.impressions IS DISTINCT FROM e.impressions END AS differs
  FROM stored s FULL OUTER JOIN expected e
    ON s.model = e.model AND s.advertiser_id = e.advertiser_id AND s.product_id = e.product_id
), k AS (
  SELECT model, advertiser_id, product_id, bool_or(has_s) AS has_s, bool_or(has_e) AS has_e,
         bool_or(has_s AND has_e AND differs) AS any_diff,
         max(sm) FILTER (WHERE differs) AS diff_m, max(sm) AS any_sm, max(em) AS em
  FROM j GROUP BY ALL
)
SELECT model, advertiser_id, product_id,
       CASE WHEN NOT has_s THEN 'missing' WHEN NOT has_e THEN 'extra' ELSE 'changed' END AS status,
       CASE WHEN has_s AND has_e THEN diff_m ELSE any_sm END AS stored_metric,
       CASE WHEN has_e THEN em END AS expected_metric
FROM k WHERE NOT has_s OR NOT has_e OR any_diff
