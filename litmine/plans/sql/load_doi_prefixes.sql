-- Blacklist lines: prefix as text, two counts (null when missing or not integers).
WITH t AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM prefix_lines
), f AS (
  SELECT line_no, string_split_regex(tl, '[ \t]+') AS fs FROM t WHERE tl <> '' AND NOT starts_with(tl, '#')
)
SELECT line_no, fs[1] AS prefix, TRY_CAST(fs[2] AS BIGINT) AS non_data, TRY_CAST(fs[3] AS BIGINT) AS data FROM f
