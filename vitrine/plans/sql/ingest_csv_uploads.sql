WITH l AS (
  SELECT file_name, line_no, split_part(file_name, '/', -3) AS kind,
         regexp_replace(line, '\r$', '') AS text
  FROM upload_lines
), f AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
           lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                            THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS fields
  FROM l
), h AS (
  SELECT file_name, kind, fields AS header FROM f WHERE line_no = 1
), d AS (
  SELECT f.file_name, f.fields, h.header,
         CASE WHEN list_position(h.header, 'date') > 0 THEN f.fields[list_position(h.header, 'date')] END AS x
  FROM f JOIN h USING (file_name) WHERE f.line_no > 1 AND f.text <> ''
), s AS (
  SELECT file_name, count(*) AS data_lines, bool_or(len(fields) > len(header)) AS too_many,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT regexp_full_match(x, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) AS bad_shape,
         count(*) FILTER (WHERE x IS NOT NULL AND regexp_full_match(x, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND try_strptime(substr(x, 1, 10), '%Y-%m-%d') IS NULL) AS bad_day
  FROM d GROUP BY file_name
), b AS (
  SELECT file_name, count(*) FILTER (WHERE text = '') AS blank_lines FROM f WHERE line_no > 1 GROUP BY file_name
), st AS (
  SELECT h.file_name, h.kind,
         CASE h.kind
           WHEN 'ads_views' THEN list_has_all(h.header, ['advertiser_id', 'product_id', 'type', 'date'])
           WHEN 'product_views' THEN list_has_all(h.header, ['advertiser_id', 'product_id', 'date'])
           WHEN 'advertiser_ids' THEN list_has_all(h.header, ['advertiser_id'])
           ELSE false END AND NOT coalesce(s.too_many, false) AND coalesce(s.bad_shape + s.bad_day, 0) = 0 AS ok
  FROM h LEFT JOIN s USING (file_name)
)
SELECT f.file_name, f.line_no, h.kind,
       CASE WHEN list_position(h.header, 'advertiser_id') > 0 THEN f.fields[list_position(h.header, 'advertiser_id')] END AS advertiser_id,
       CASE WHEN list_position(h.header, 'product_id') > 0 THEN f.fields[list_position(h.header, 'product_id')] END AS product_id,
       CASE WHEN list_position(h.header, 'type') > 0 THEN f.fields[list_position(h.header, 'type')] END AS type,
       CASE WHEN list_position(h.header, 'date') > 0
            THEN try_strptime(substr(f.fields[list_position(h.header, 'date')], 1, 10), '%Y-%m-%d')::DATE END AS date
FROM f JOIN h USING (file_name) JOIN st USING (file_name)
WHERE f.line_no > 1 AND f.text <> '' AND st.ok
