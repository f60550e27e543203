SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY user_id
