-- Last line per exact (domain, accno).
WITH t AS (
  SELECT line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cache_lines
), f AS (
  SELECT line_no, line, string_split_regex(tl, '[ \t]+') AS fs
  FROM t WHERE tl <> '' AND NOT starts_with(tl, '#')
), c AS (
  SELECT line_no, fs[1] AS accno, fs[2] AS domain, contains(line, ' valid ' || fs[2]) AS is_valid
  FROM f WHERE len(fs) >= 2
)
SELECT domain, accno, arg_max(is_valid, line_no) AS is_valid, max(line_no) AS line_no
FROM c GROUP BY domain, accno
