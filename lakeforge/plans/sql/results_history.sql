-- History rows per delivery (version = delivery index from 0) and the final delete.
WITH d AS (
  SELECT * FROM results WHERE file_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId DESC) = 1),
k AS (SELECT * FROM d
      QUALIFY row_number() OVER (PARTITION BY file_date, resultId, raceId ORDER BY driverId DESC) = 1),
v AS (SELECT *, CAST(dense_rank() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version FROM k),
h AS (SELECT resultId AS result_id, raceId AS race_id, version,
             CASE WHEN version = min(version) OVER (PARTITION BY resultId, raceId) THEN 'insert' ELSE 'update' END AS op,
             driverId AS driver_id, constructorId AS constructor_id, grid, position,
             positionText AS position_text, positionOrder AS position_order, points, laps, milliseconds, file_date
      FROM v),
cur AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY version DESC) = 1)
SELECT * FROM h
UNION ALL
SELECT result_id, race_id, CAST((SELECT max(version) + 1 FROM v) AS INTEGER) AS version, 'delete' AS op,
       driver_id, constructor_id, grid, position, position_text, position_order, points, laps, milliseconds, file_date
FROM cur WHERE position > 10
