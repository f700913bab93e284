SELECT rating, count(*) AS rows FROM ratings GROUP BY rating
