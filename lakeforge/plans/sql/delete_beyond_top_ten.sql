WITH cur AS ({current_results})
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points
FROM cur WHERE position IS NULL OR position <= 10
