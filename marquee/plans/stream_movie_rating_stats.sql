SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT movie_id, rating FROM user_ratings UNION ALL SELECT movie_id, rating FROM new_ratings)
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY movie_id
