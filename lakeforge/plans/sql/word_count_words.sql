WITH t AS (SELECT lower(unnest(regexp_split_to_array(text, '[^\p{L}\p{Nd}_]+'))) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
