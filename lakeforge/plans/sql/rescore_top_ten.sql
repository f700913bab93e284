WITH cur AS ({current_results})
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM cur
