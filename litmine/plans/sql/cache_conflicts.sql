-- Keys with both valid and invalid lines, and their final verdict.
WITH t AS (
  SELECT line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cache_lines
), f AS (
  SELECT line_no, line, string_split_regex(tl, '[ \t]+') AS fs
  FROM t WHERE tl <> '' AND NOT starts_with(tl, '#')
), c AS (
  SELECT line_no, fs[1] AS accno, fs[2] AS domain, contains(line, ' valid ' || fs[2]) AS is_valid
  FROM f WHERE len(fs) >= 2
)
SELECT domain, accno, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_lines,
       arg_max(is_valid, line_no) AS final_is_valid, max(line_no) AS last_line_no
FROM c GROUP BY domain, accno
HAVING count(*) FILTER (WHERE is_valid) > 0 AND count(*) FILTER (WHERE NOT is_valid) > 0
