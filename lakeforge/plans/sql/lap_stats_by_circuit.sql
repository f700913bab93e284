WITH cur AS ({current_lap_times})
SELECT r.circuitId AS circuit_id, count(*) AS laps, count(DISTINCT c.raceId) AS races,
       sum(c.milliseconds) AS total_ms, min(c.milliseconds) AS min_ms, max(c.milliseconds) AS max_ms,
       avg(c.milliseconds) AS mean_ms, min(r.date) AS first_race, max(r.date) AS last_race
FROM cur c JOIN races r ON c.raceId = r.raceId GROUP BY r.circuitId
