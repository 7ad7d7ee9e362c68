-- Registry ids normalised like candidate ids: cut version (not for DOIs), one trailing ')', upper-case.
SELECT domain, id,
       upper(regexp_replace(CASE WHEN domain = 'doi' THEN id ELSE split_part(id, '.', 1) END, '\)$', '')) AS norm_id
FROM id_registry
