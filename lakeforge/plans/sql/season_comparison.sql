WITH cur AS ({current_results}),
j AS (SELECT c.driverId, c.points, r.year FROM cur c JOIN races r ON c.raceId = r.raceId
      WHERE r.year IN (2019, 2020))
SELECT driverId AS driver_id,
       sum(CASE WHEN year = 2019 THEN CAST(points AS DOUBLE) END) AS points_a,
       sum(CASE WHEN year = 2020 THEN CAST(points AS DOUBLE) END) AS points_b,
       count(*) FILTER (WHERE year = 2019) AS races_a,
       count(*) FILTER (WHERE year = 2020) AS races_b
FROM j GROUP BY driverId
