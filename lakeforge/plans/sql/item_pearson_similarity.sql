WITH r AS (SELECT userID, movieID, CAST(rating AS HUGEINT) AS rating FROM ratings
           WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL),
p AS (SELECT a.movieID AS movie1, b.movieID AS movie2, a.rating AS x, b.rating AS y
      FROM r a JOIN r b ON a.userID = b.userID AND a.movieID < b.movieID),
s AS (SELECT movie1, movie2, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
             sum(x * x) AS sxx, sum(y * y) AS syy FROM p GROUP BY movie1, movie2)
SELECT movie1, movie2,
       CASE WHEN n * sxx - sx * sx = 0 OR n * syy - sy * sy = 0 THEN NULL
            ELSE CAST(n * sxy - sx * sy AS DOUBLE)
                 / (sqrt(CAST(n * sxx - sx * sx AS DOUBLE)) * sqrt(CAST(n * syy - sy * sy AS DOUBLE))) END AS score,
       n AS pairs
FROM s
