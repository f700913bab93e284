WITH cur AS ({current_results})
SELECT r.year AS race_year, count(DISTINCT c.driverId) AS drivers,
       count(DISTINCT c.constructorId) AS teams, count(DISTINCT c.raceId) AS races
FROM cur c JOIN races r ON c.raceId = r.raceId GROUP BY r.year
