SELECT topic, CAST(time_bucket(INTERVAL 1 HOUR, CAST("timestamp" AS TIMESTAMP)) AS TIMESTAMP) AS window_start,
       CAST(time_bucket(INTERVAL 1 HOUR, CAST("timestamp" AS TIMESTAMP)) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       count(*) AS messages
FROM messages GROUP BY ALL
