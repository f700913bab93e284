-- Neighbours of movie 50 with cosine > 0.97 over more than 50 co-ratings, best 10.
WITH s AS ({item_cosine_similarity}),
c AS (SELECT CASE WHEN movie1 = 50 THEN movie2 ELSE movie1 END AS neighbor, score, pairs
      FROM s WHERE (movie1 = 50 OR movie2 = 50) AND score > 0.97 AND pairs > 50)
SELECT CAST(row_number() OVER (ORDER BY score DESC, neighbor) AS INTEGER) AS rank, neighbor, score, pairs
FROM c QUALIFY rank <= 10
