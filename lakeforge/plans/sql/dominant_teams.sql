WITH c AS ({calculated_points})
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM c GROUP BY team_name HAVING count(*) >= 100
