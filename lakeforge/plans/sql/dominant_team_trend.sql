WITH c AS ({calculated_points}),
l AS (SELECT team_name FROM c GROUP BY team_name HAVING count(*) >= 100
      QUALIFY rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) <= 5)
SELECT race_year, team_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM c WHERE team_name IN (SELECT team_name FROM l) OR (team_name IS NULL AND EXISTS (SELECT 1 FROM l WHERE team_name IS NULL))
GROUP BY race_year, team_name
