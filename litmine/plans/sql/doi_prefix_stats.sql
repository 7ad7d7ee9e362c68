-- Per cleaned prefix: non-data, data, unknown and all rows.
WITH c AS (
  SELECT lower(regexp_replace(trim(doi), '^https://doi\.org/', '')) AS d, is_data FROM doi_catalog
), p AS (
  SELECT CASE WHEN strpos(d, '/') > 0 THEN split_part(d, '/', 1) ELSE '' END AS prefix, is_data FROM c
)
SELECT prefix, count(*) FILTER (WHERE is_data = false) AS non_data, count(*) FILTER (WHERE is_data = true) AS data,
       count(*) FILTER (WHERE is_data IS NULL) AS unknown, count(*) AS total
FROM p GROUP BY prefix
