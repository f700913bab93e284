WITH t AS (SELECT unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0B}\x{85}]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
