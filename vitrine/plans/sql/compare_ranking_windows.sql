WITH e AS (
  SELECT 'view' AS kind, advertiser_id, product_id, date AS text FROM product_views
  UNION ALL
  SELECT type, advertiser_id, product_id, date FROM ads_views WHERE type IN ('click', 'impression')
), daily AS (
  SELECT kind, advertiser_id, product_id, try_strptime(substr(text, 1, 10), '%Y-%m-%d')::DATE AS day, count(*) AS n FROM e
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
    AND regexp_full_match(text, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  GROUP BY ALL
), runs AS (
  SELECT unnest(generate_series(DATE '2024-11-29', DATE '2024-12-24', INTERVAL 1 DAY))::DATE AS date
), histories AS (
  SELECT * FROM (VALUES ('7 days', 7), ('28 days', 28), ('all', 100000)) AS h(history, days)
), counts AS (
  SELECT history, date, advertiser_id, product_id, sum(n) FILTER (WHERE kind = 'view') AS views,
         sum(n) FILTER (WHERE kind = 'click') AS clicks, sum(n) FILTER (WHERE kind = 'impression') AS impressions
  FROM runs CROSS JOIN histories JOIN daily ON day <= date AND day > date - days
  GROUP BY ALL
), metrics AS (
  SELECT 'TopProducts' AS model, history, date, advertiser_id, product_id, views::DOUBLE AS metric FROM counts WHERE views > 0
  UNION ALL
  SELECT 'TopCTR', history, date, advertiser_id, product_id, clicks::DOUBLE / impressions FROM counts WHERE clicks > 0 AND impressions > 0
), ranked AS (
  SELECT model, history, date, advertiser_id, product_id FROM metrics
  QUALIFY row_number() OVER (PARTITION BY model, history, date, advertiser_id ORDER BY metric DESC, product_id) <= 20
), ahead AS (
  SELECT CASE kind WHEN 'view' THEN 'TopProducts' ELSE 'TopCTR' END AS model, date, advertiser_id, product_id, sum(n) AS n
  FROM runs JOIN daily ON day BETWEEN date + 1 AND date + 7 WHERE kind IN ('view', 'click')
  GROUP BY ALL
), total AS (
  SELECT model, date, sum(n) AS outcomes FROM ahead GROUP BY ALL
), hit AS (
  SELECT model, history, date, sum(n) AS hits FROM ranked JOIN ahead USING (model, date, advertiser_id, product_id) GROUP BY ALL
)
SELECT model, history, date, coalesce(outcomes, 0)::BIGINT AS outcomes, coalesce(hits, 0)::BIGINT AS hits,
       coalesce(hits, 0)::DOUBLE / outcomes AS hit_rate
FROM runs CROSS JOIN histories CROSS JOIN (VALUES ('TopProducts'), ('TopCTR')) AS m(model)
LEFT JOIN total USING (model, date) LEFT JOIN hit USING (model, history, date)
