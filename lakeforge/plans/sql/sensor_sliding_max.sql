WITH s AS (SELECT key, reading, TRY_STRPTIME(created_time, '%Y-%m-%d %H:%M:%S') AS et
           FROM ({decoded_messages}) WHERE topic = 'sensors'),
x AS (SELECT key, reading,
             time_bucket(INTERVAL 5 MINUTE, et) - INTERVAL (5 * k) MINUTE AS window_start
      FROM s, range(3) AS r(k) WHERE et IS NOT NULL)
SELECT key AS sensor, window_start, window_start + INTERVAL 15 MINUTE AS window_end, max(reading) AS max_reading
FROM x GROUP BY ALL
