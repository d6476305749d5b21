SELECT type, count(*)::BIGINT AS rows, CASE WHEN type IN ('click', 'impression') THEN type END AS counted_as
FROM ads_views GROUP BY ALL
