WITH hv AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id) AS rn
    FROM stored_top_products s
    WHERE date >= (SELECT max(date) FROM stored_top_products m WHERE m.advertiser_id = s.advertiser_id) - INTERVAL 6 DAY
  ) WHERE rn = 1
), hc AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id) AS rn
    FROM stored_top_ctr_products s
    WHERE date >= (SELECT max(date) FROM stored_top_ctr_products m WHERE m.advertiser_id = s.advertiser_id) - INTERVAL 6 DAY
  ) WHERE rn = 1
), lv AS (
  SELECT advertiser_id, list({'product_id': product_id, 'views': views, 'date': strftime(date, '%Y-%m-%d')} ORDER BY date DESC) AS l
  FROM hv GROUP BY advertiser_id
), lc AS (
  SELECT advertiser_id, list({'product_id': product_id, 'ctr': ctr, 'date': strftime(date, '%Y-%m-%d')} ORDER BY date DESC) AS l
  FROM hc GROUP BY advertiser_id
)
SELECT coalesce(lv.advertiser_id, lc.advertiser_id) AS advertiser_id,
       to_json({'history': {'top_products': coalesce(lv.l, []), 'top_ctr': coalesce(lc.l, [])}})::VARCHAR AS document
FROM lv FULL OUTER JOIN lc ON lv.advertiser_id = lc.advertiser_id
