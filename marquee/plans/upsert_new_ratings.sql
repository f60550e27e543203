WITH v AS (
  SELECT user_id, movie_id, rating, rated_at, 0 AS src FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 1 AS src FROM new_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)
SELECT user_id, movie_id, arg_max(rating, (rated_at, src, rating)) AS rating, max(rated_at) AS rated_at
FROM v GROUP BY user_id, movie_id
