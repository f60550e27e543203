WITH listed AS (
    SELECT movie_id, min(coalesce(trim(title, ' '), '')) AS title
    FROM movies
    GROUP BY movie_id
), kept AS (
    SELECT movie_id, CASE WHEN title = '' THEN movie_id
                          ELSE min(movie_id) OVER (PARTITION BY title) END AS kept_id
    FROM listed
)
SELECT user_id, coalesce(kept_id, movie_id) AS movie_id, movie_id AS old_movie_id, rating, rated_at
FROM user_ratings LEFT JOIN kept USING (movie_id)
