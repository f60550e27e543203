SELECT user_id, movie_id, rating, rated_at FROM user_ratings
UNION ALL
SELECT user_id, movie_id, rating, rated_at FROM new_ratings
