WITH c AS ({calculated_points}),
l AS (SELECT driver_id FROM c GROUP BY driver_id HAVING count(*) >= 50
      QUALIFY rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) <= 10)
SELECT race_year, driver_id, max(driver_name) AS driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM c WHERE driver_id IN (SELECT driver_id FROM l) GROUP BY race_year, driver_id
