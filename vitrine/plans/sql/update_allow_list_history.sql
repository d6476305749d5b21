WITH listed AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
SELECT advertiser_id, valid_from,
       CASE WHEN valid_to IS NULL AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.advertiser_id = h.advertiser_id)
            THEN DATE '2024-12-31' ELSE valid_to END AS valid_to
FROM advertiser_ids_history h
UNION ALL
SELECT advertiser_id, DATE '2024-12-31', NULL FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM advertiser_ids_history h WHERE h.advertiser_id = l.advertiser_id AND h.valid_to IS NULL)
