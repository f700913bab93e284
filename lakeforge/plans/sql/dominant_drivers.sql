WITH c AS ({calculated_points})
SELECT driver_id, max(driver_name) AS driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM c GROUP BY driver_id HAVING count(*) >= 50
