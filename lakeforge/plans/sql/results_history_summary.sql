WITH h AS ({results_history}),
dates AS (SELECT CAST(dense_rank() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version, file_date AS delivery_date
          FROM (SELECT DISTINCT file_date FROM results WHERE file_date IS NOT NULL)),
versions AS (SELECT * FROM dates
             UNION ALL SELECT CAST(max(version) + 1 AS INTEGER), CAST(NULL AS DATE) FROM dates)
SELECT v.version, v.delivery_date,
       count(h.op) FILTER (WHERE h.op = 'insert') AS inserted,
       count(h.op) FILTER (WHERE h.op = 'update') AS updated,
       count(h.op) FILTER (WHERE h.op = 'delete') AS deleted
FROM versions v LEFT JOIN h ON h.version = v.version
GROUP BY v.version, v.delivery_date
