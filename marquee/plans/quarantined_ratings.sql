SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'invalid_rating' END AS reason
FROM user_ratings WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
