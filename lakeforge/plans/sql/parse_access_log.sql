WITH l AS (SELECT value AS v FROM messages WHERE topic = 'weblog' AND value IS NOT NULL),
q AS (SELECT v, regexp_extract(v, '^(\S+)', 1) AS h, regexp_extract(v, '^[^"]*"([^"]*)"', 1) AS req FROM l)
SELECT CASE WHEN strpos(h, '.') > 0 THEN h ELSE '' END AS host,
       regexp_extract(v, '^[^\[]*\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS timestamp,
       CASE WHEN regexp_matches(req, '^(\S+)\s+(\S+)') THEN regexp_extract(req, '^(\S+)\s+(\S+)(?:\s+(\S+))?', 1) ELSE '' END AS method,
       CASE WHEN regexp_matches(req, '^(\S+)\s+(\S+)') THEN regexp_extract(req, '^(\S+)\s+(\S+)(?:\s+(\S+))?', 2) ELSE '' END AS endpoint,
       CASE WHEN regexp_matches(req, '^(\S+)\s+(\S+)') THEN regexp_extract(req, '^(\S+)\s+(\S+)(?:\s+(\S+))?', 3) ELSE '' END AS protocol,
       TRY_CAST(nullif(regexp_extract(v, '\s(\d{3})\s', 1), '') AS INTEGER) AS status,
       TRY_CAST(nullif(regexp_extract(v, '\s(\d+)$', 1), '') AS INTEGER) AS content_size
FROM q
