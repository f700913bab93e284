WITH cur AS ({current_results})
SELECT raceId AS race_id, count(*) AS rows FROM cur GROUP BY raceId
