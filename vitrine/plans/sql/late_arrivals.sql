WITH e AS (
  SELECT 'ads_views' AS log, received_at, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS event_day FROM ads_views
  UNION ALL
  SELECT 'product_views', received_at, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END FROM product_views
), f AS (
  SELECT log, event_day, received_at,
         (event_day::TIMESTAMP + INTERVAL 47 HOUR) AT TIME ZONE 'UTC' AS fired
  FROM e WHERE event_day IS NOT NULL
)
SELECT log, event_day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE received_at > fired)::BIGINT AS late,
       max(CASE WHEN received_at > fired THEN (epoch_us(received_at) - epoch_us(fired)) / 3600e6 END) AS max_delay_hours
FROM f GROUP BY ALL
