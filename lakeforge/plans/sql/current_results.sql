-- The processed results after every delivery: per delivery one row per
-- (race, driver) with the greatest result id; per (result, race) the newest delivery.
WITH d AS (
  SELECT * FROM results WHERE file_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId DESC) = 1)
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
