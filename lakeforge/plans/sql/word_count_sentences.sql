WITH p AS (SELECT unnest(string_split(text, '.')) AS piece FROM documents WHERE text IS NOT NULL),
t AS (SELECT unnest(string_split(piece, ' ')) AS tok FROM p),
w AS (SELECT lower(regexp_replace(tok, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS word FROM t)
SELECT word, count(*) AS count FROM w WHERE regexp_matches(word, '[a-z]') GROUP BY word
