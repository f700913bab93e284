WITH s AS (SELECT * FROM ({decoded_messages}) WHERE topic = 'sensors' AND reading IS NOT NULL)
SELECT key AS sensor, min(reading) AS min_c, max(reading) AS max_c,
       CAST(round(CAST(min(reading) AS DECIMAL(38, 10)) * 9 / 5 + 32, 2) AS DOUBLE) AS min_f,
       CAST(round(CAST(max(reading) AS DECIMAL(38, 10)) * 9 / 5 + 32, 2) AS DOUBLE) AS max_f
FROM s GROUP BY key
