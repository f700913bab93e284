WITH t AS (SELECT unnest(string_split(text, ' ')) AS tok FROM documents WHERE text IS NOT NULL),
w AS (SELECT regexp_extract(lower(tok), '^[a-z]+') AS word FROM t)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
