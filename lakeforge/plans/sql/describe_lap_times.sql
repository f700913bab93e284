SELECT 'lap' AS column_name, count(lap) AS n, avg(lap) AS mean, stddev_samp(lap) AS stddev,
       CAST(min(lap) AS DOUBLE) AS min, CAST(max(lap) AS DOUBLE) AS max FROM lap_times
UNION ALL
SELECT 'position', count(position), avg(position), stddev_samp(position),
       CAST(min(position) AS DOUBLE), CAST(max(position) AS DOUBLE) FROM lap_times
UNION ALL
SELECT 'milliseconds', count(milliseconds), avg(milliseconds), stddev_samp(milliseconds),
       CAST(min(milliseconds) AS DOUBLE), CAST(max(milliseconds) AS DOUBLE) FROM lap_times
