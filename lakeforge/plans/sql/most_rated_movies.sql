SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movieID) AS INTEGER) AS rank,
       movieID AS movie_id, count(*) AS ratings
FROM ratings WHERE movieID IS NOT NULL GROUP BY movieID
QUALIFY rank <= 10
