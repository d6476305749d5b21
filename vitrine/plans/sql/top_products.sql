WITH listed AS (
  SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
), counted AS (
  SELECT v.advertiser_id, v.product_id
  FROM product_views v JOIN listed l ON v.advertiser_id = l.advertiser_id
  WHERE v.product_id IS NOT NULL
    AND regexp_full_match(v.date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND try_strptime(substr(v.date, 1, 10), '%Y-%m-%d')::DATE <= DATE '2024-12-15'
), pairs AS (
  SELECT advertiser_id, product_id, count(*) AS views FROM counted GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS rn FROM pairs
)
SELECT advertiser_id, product_id, views::BIGINT AS views, DATE '2024-12-15' AS date FROM ranked WHERE rn <= 20
