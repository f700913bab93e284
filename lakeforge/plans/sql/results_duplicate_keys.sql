WITH cur AS ({current_results})
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS copies
FROM cur GROUP BY raceId, driverId HAVING count(*) > 1
