WITH cur AS ({current_results}),
laps AS ({current_lap_times}),
e AS (SELECT raceId, driverId, max(laps) AS n FROM cur WHERE laps >= 1 GROUP BY raceId, driverId),
x AS (SELECT raceId, driverId, unnest(range(1, n + 1)) AS lap FROM e)
SELECT x.raceId AS race_id, x.driverId AS driver_id, CAST(x.lap AS INTEGER) AS lap FROM x
WHERE NOT EXISTS (SELECT 1 FROM laps l WHERE l.raceId = x.raceId AND l.driverId = x.driverId AND l.lap = x.lap)
