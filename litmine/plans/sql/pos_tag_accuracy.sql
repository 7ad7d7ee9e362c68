-- Lexicon tagger trained on sentences with sent_id % 10 != 0, scored on the rest.
WITH train AS (SELECT * FROM pos_corpus WHERE sent_id % 10 <> 0),
test AS (SELECT token, pos AS gold FROM pos_corpus WHERE sent_id % 10 = 0 AND pos IS NOT NULL),
c AS (SELECT token AS word, pos, count(*) AS n FROM train WHERE pos IS NOT NULL GROUP BY token, pos),
lex AS (SELECT word, pos FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, pos) AS rk FROM c) WHERE rk = 1),
dflt AS (SELECT pos FROM train WHERE pos IS NOT NULL GROUP BY pos ORDER BY count(*) DESC, pos LIMIT 1),
scored AS (SELECT t.gold, coalesce(l.pos, (SELECT pos FROM dflt)) AS pred FROM test t LEFT JOIN lex l ON t.token = l.word),
per AS (SELECT gold AS tag, count(*) AS tokens, count(*) FILTER (WHERE gold = pred) AS correct FROM scored GROUP BY gold
        UNION ALL SELECT 'ALL', count(*), count(*) FILTER (WHERE gold = pred) FROM scored)
SELECT tag, tokens, correct, correct / tokens AS accuracy FROM per
