SELECT
  (SELECT count(*) FROM user_ratings) AS n_rating_rows,
  (SELECT count(*) FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_valid_ratings,
  (SELECT count(DISTINCT user_id) FROM user_ratings) AS n_users,
  (SELECT count(DISTINCT movie_id) FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_rated_movies,
  (SELECT count(*) FROM movies) AS n_movies,
  (SELECT count(*) FROM movie_metadata) AS n_metadata,
  (SELECT count(*) FROM movie_credits) AS n_credits,
  (SELECT count(*) FROM movie_metadata WHERE tmdb_id IN (SELECT tmdb_id FROM movie_credits)) AS n_items
