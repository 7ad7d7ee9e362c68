-- Top 1000 prefixes by non-data DOIs (ties: larger prefix), minus data issuers and the allow list.
WITH c AS (
  SELECT lower(regexp_replace(trim(doi), '^https://doi\.org/', '')) AS d, is_data FROM doi_catalog
), p AS (
  SELECT CASE WHEN strpos(d, '/') > 0 THEN split_part(d, '/', 1) ELSE '' END AS prefix, is_data FROM c
), s AS (
  SELECT prefix, count(*) FILTER (WHERE is_data = false) AS non_data, count(*) FILTER (WHERE is_data = true) AS data
  FROM p WHERE prefix <> '' GROUP BY prefix
), r AS (
  SELECT *, row_number() OVER (ORDER BY non_data DESC, prefix DESC) AS rank FROM s
)
SELECT prefix, non_data, data, CAST(rank AS INTEGER) AS rank FROM r
WHERE rank <= 1000 AND data = 0 AND prefix NOT IN ('10.2210')
