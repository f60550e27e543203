WITH valid AS (
    SELECT DISTINCT user_id, movie_id, rated_at, rating
    FROM user_ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), listed AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)')
), genre_history AS (
    SELECT user_id, movie_id, rated_at, rating, avg(rating) OVER (
        PARTITION BY user_id, genre ORDER BY rated_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS genre_mean
    FROM valid JOIN listed USING (movie_id)
), taste AS (
    SELECT user_id, movie_id, rated_at, rating, avg(genre_mean) AS taste_mean
    FROM genre_history
    GROUP BY ALL
)
SELECT user_id, movie_id, rated_at, rating,
       count(*) OVER of_user AS user_count, avg(rating) OVER of_user AS user_mean,
       count(*) OVER of_movie AS movie_count, avg(rating) OVER of_movie AS movie_mean, taste_mean
FROM valid LEFT JOIN taste USING (user_id, movie_id, rated_at, rating)
WINDOW of_user AS (PARTITION BY user_id ORDER BY rated_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       of_movie AS (PARTITION BY movie_id ORDER BY rated_at
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
