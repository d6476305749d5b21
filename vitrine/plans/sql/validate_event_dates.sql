SELECT log, date, count(*)::BIGINT AS rows FROM (
  SELECT 'ads_views' AS log, date, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d FROM ads_views
  UNION ALL
  SELECT 'product_views', date, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END FROM product_views
) WHERE date IS NOT NULL AND d IS NULL
GROUP BY ALL
