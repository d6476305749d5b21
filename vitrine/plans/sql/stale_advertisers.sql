WITH l AS (
  SELECT 'TopProducts' AS model, advertiser_id, max(date) AS latest_date,
         (SELECT max(date) FROM stored_top_products) AS t
  FROM stored_top_products GROUP BY advertiser_id
  UNION ALL
  SELECT 'TopCTR', advertiser_id, max(date), (SELECT max(date) FROM stored_top_ctr_products)
  FROM stored_top_ctr_products GROUP BY advertiser_id
)
SELECT model, advertiser_id, latest_date, (t - latest_date)::INT AS days_behind,
       advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AS listed
FROM l WHERE latest_date < t
