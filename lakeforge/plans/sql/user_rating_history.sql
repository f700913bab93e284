SELECT userID, movieID, rating, timestamp FROM ratings WHERE userID IN (1, 2, 3)
