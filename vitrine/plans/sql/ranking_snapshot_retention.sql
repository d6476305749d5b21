WITH f AS (
  SELECT regexp_extract(path, '^(snapshots/([^/]+)/run_date=(\d{4}-\d{2}-\d{2})/)', ['folder', 'dataset', 'day']) AS p, size_bytes
  FROM snapshot_files
)
SELECT p.folder AS folder, p.dataset AS dataset, try_strptime(p.day, '%Y-%m-%d')::DATE AS run_date, count(*) AS files, sum(size_bytes)::BIGINT AS bytes
FROM f
WHERE p.folder <> '' AND try_strptime(p.day, '%Y-%m-%d')::DATE < DATE '2024-12-17'
  AND NOT EXISTS (SELECT 1 FROM stored_top_products s WHERE s.date = try_strptime(p.day, '%Y-%m-%d')::DATE)
  AND NOT EXISTS (SELECT 1 FROM stored_top_ctr_products s WHERE s.date = try_strptime(p.day, '%Y-%m-%d')::DATE)
GROUP BY ALL
