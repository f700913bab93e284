WITH cur AS ({current_lap_times})
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM cur
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
