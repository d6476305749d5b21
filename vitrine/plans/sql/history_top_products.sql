WITH w AS (
  SELECT s.*, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id) AS rn
  FROM stored_top_products s
  WHERE date >= (SELECT max(date) FROM stored_top_products m WHERE m.advertiser_id = s.advertiser_id) - INTERVAL 6 DAY
)
SELECT advertiser_id, date, product_id, views FROM w WHERE rn = 1 ORDER BY advertiser_id, date DESC
