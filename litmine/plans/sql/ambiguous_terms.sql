-- Normalised names that map to two or more distinct entities.
WITH n AS (
  SELECT lower(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS term, entity_type, entity_id
  FROM entity_names WHERE name IS NOT NULL
), d AS (SELECT DISTINCT term, entity_type, entity_id FROM n WHERE term <> '')
SELECT term, CAST(count(*) AS INTEGER) AS n_entities, CAST(count(DISTINCT entity_type) AS INTEGER) AS n_types,
       list_sort(list(DISTINCT entity_type)) AS types
FROM d GROUP BY term HAVING count(*) >= 2
