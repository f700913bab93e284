WITH l AS ({parse_access_log}),
r AS (SELECT host, try_strptime(left(timestamp, 20), '%d/%b/%Y:%H:%M:%S')
             - (CASE WHEN substr(timestamp, 22, 1) = '-' THEN -1 ELSE 1 END)
               * to_minutes(60 * TRY_CAST(substr(timestamp, 23, 2) AS INTEGER) + TRY_CAST(substr(timestamp, 25, 2) AS INTEGER)) AS requested,
             status, content_size FROM l WHERE host <> ''),
s AS (SELECT *, coalesce(requested > lag(requested) OVER (PARTITION BY host ORDER BY requested) + INTERVAL 30 MINUTE, true) AS starts FROM r WHERE requested IS NOT NULL),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY requested) AS visit FROM s)
SELECT host, min(requested) AS started_at, max(requested) AS ended_at, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
