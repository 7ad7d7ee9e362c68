-- Most frequent tag per word (ties: smallest tag), its count and the word's total.
WITH c AS (
  SELECT token AS word, pos, count(*) AS n FROM pos_corpus WHERE pos IS NOT NULL GROUP BY token, pos
), r AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, pos) AS rk, sum(n) OVER (PARTITION BY word) AS total
  FROM c
)
SELECT word, pos, n, CAST(total AS BIGINT) AS total FROM r WHERE rk = 1
