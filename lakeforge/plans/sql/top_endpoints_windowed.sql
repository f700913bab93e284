WITH l AS (SELECT value AS v, CAST("timestamp" AS TIMESTAMP) AS ts FROM messages WHERE topic = 'weblog' AND value IS NOT NULL),
q AS (SELECT ts, regexp_extract(v, '^[^"]*"([^"]*)"', 1) AS req FROM l),
e AS (SELECT ts, CASE WHEN regexp_matches(req, '^(\S+)\s+(\S+)') THEN regexp_extract(req, '^(\S+)\s+(\S+)', 2) ELSE '' END AS endpoint FROM q),
x AS (SELECT endpoint, time_bucket(INTERVAL 10 SECOND, ts) - INTERVAL (10 * k) SECOND AS window_start
      FROM e, range(3) AS r(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint, count(*) AS hits
FROM x GROUP BY ALL
