-- Text before the first '/', as stored; empty when there is no '/'.
SELECT doi, CASE WHEN strpos(doi, '/') > 0 THEN split_part(doi, '/', 1) ELSE '' END AS prefix FROM doi_catalog
