WITH r AS (SELECT userID, movieID, rating FROM ratings
           WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL),
p AS (SELECT a.movieID AS movie1, b.movieID AS movie2, a.rating AS x, b.rating AS y
      FROM r a JOIN r b ON a.userID = b.userID AND a.movieID < b.movieID)
SELECT movie1, movie2,
       CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) = 0 THEN 0.0
            ELSE sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) END AS score,
       count(*) AS pairs
FROM p GROUP BY movie1, movie2
