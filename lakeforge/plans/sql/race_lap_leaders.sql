WITH cur AS ({current_lap_times}),
e AS (SELECT raceId AS race_id, driverId AS driver_id, lap, sum(milliseconds) OVER w AS elapsed_ms, count(milliseconds) OVER w AS laps
      FROM cur WHERE lap >= 1 WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)),
p AS (SELECT *, row_number() OVER w AS place, lead(elapsed_ms) OVER w AS next_ms FROM e WHERE laps = lap
      WINDOW w AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id))
SELECT race_id, lap, driver_id AS leader_id, CAST(elapsed_ms AS BIGINT) AS elapsed_ms, CAST(next_ms - elapsed_ms AS BIGINT) AS gap_ms,
       coalesce(lag(driver_id) OVER (PARTITION BY race_id ORDER BY lap) <> driver_id, false) AS lead_changed
FROM p WHERE place = 1
