-- One row per column of the raw results feed.
WITH p AS (
  SELECT 'resultId' AS column_name, count(*) - count("resultId") AS nulls, count(DISTINCT "resultId") AS "distinct", CAST(min("resultId") AS VARCHAR) AS min_value, CAST(max("resultId") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'raceId' AS column_name, count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS "distinct", CAST(min("raceId") AS VARCHAR) AS min_value, CAST(max("raceId") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'driverId' AS column_name, count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS "distinct", CAST(min("driverId") AS VARCHAR) AS min_value, CAST(max("driverId") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'constructorId' AS column_name, count(*) - count("constructorId") AS nulls, count(DISTINCT "constructorId") AS "distinct", CAST(min("constructorId") AS VARCHAR) AS min_value, CAST(max("constructorId") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'number' AS column_name, count(*) - count("number") AS nulls, count(DISTINCT "number") AS "distinct", CAST(min("number") AS VARCHAR) AS min_value, CAST(max("number") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'grid' AS column_name, count(*) - count("grid") AS nulls, count(DISTINCT "grid") AS "distinct", CAST(min("grid") AS VARCHAR) AS min_value, CAST(max("grid") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'position' AS column_name, count(*) - count("position") AS nulls, count(DISTINCT "position") AS "distinct", CAST(min("position") AS VARCHAR) AS min_value, CAST(max("position") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'positionText' AS column_name, count(*) - count("positionText") AS nulls, count(DISTINCT "positionText") AS "distinct", CAST(min("positionText") AS VARCHAR) AS min_value, CAST(max("positionText") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'positionOrder' AS column_name, count(*) - count("positionOrder") AS nulls, count(DISTINCT "positionOrder") AS "distinct", CAST(min("positionOrder") AS VARCHAR) AS min_value, CAST(max("positionOrder") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'points' AS column_name, count(*) - count("points") AS nulls, count(DISTINCT "points") AS "distinct", CAST(min("points") AS VARCHAR) AS min_value, CAST(max("points") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'laps' AS column_name, count(*) - count("laps") AS nulls, count(DISTINCT "laps") AS "distinct", CAST(min("laps") AS VARCHAR) AS min_value, CAST(max("laps") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'time' AS column_name, count(*) - count("time") AS nulls, count(DISTINCT "time") AS "distinct", CAST(min("time") AS VARCHAR) AS min_value, CAST(max("time") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'milliseconds' AS column_name, count(*) - count("milliseconds") AS nulls, count(DISTINCT "milliseconds") AS "distinct", CAST(min("milliseconds") AS VARCHAR) AS min_value, CAST(max("milliseconds") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'fastestLap' AS column_name, count(*) - count("fastestLap") AS nulls, count(DISTINCT "fastestLap") AS "distinct", CAST(min("fastestLap") AS VARCHAR) AS min_value, CAST(max("fastestLap") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'rank' AS column_name, count(*) - count("rank") AS nulls, count(DISTINCT "rank") AS "distinct", CAST(min("rank") AS VARCHAR) AS min_value, CAST(max("rank") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'fastestLapTime' AS column_name, count(*) - count("fastestLapTime") AS nulls, count(DISTINCT "fastestLapTime") AS "distinct", CAST(min("fastestLapTime") AS VARCHAR) AS min_value, CAST(max("fastestLapTime") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'fastestLapSpeed' AS column_name, count(*) - count("fastestLapSpeed") AS nulls, count(DISTINCT "fastestLapSpeed") AS "distinct", CAST(min("fastestLapSpeed") AS VARCHAR) AS min_value, CAST(max("fastestLapSpeed") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'statusId' AS column_name, count(*) - count("statusId") AS nulls, count(DISTINCT "statusId") AS "distinct", CAST(min("statusId") AS VARCHAR) AS min_value, CAST(max("statusId") AS VARCHAR) AS max_value FROM results
  UNION ALL SELECT 'file_date' AS column_name, count(*) - count("file_date") AS nulls, count(DISTINCT "file_date") AS "distinct", strftime(min("file_date"), '%Y-%m-%d') AS min_value, strftime(max("file_date"), '%Y-%m-%d') AS max_value FROM results),
d AS (SELECT (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS duplicate_rows)
SELECT p.*, d.duplicate_rows FROM p, d
