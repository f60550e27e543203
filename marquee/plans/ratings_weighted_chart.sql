WITH s AS (
  SELECT r.movie_id, m.title, count(*) AS vote_count, avg(r.rating) AS vote_average
  FROM user_ratings r JOIN movies m ON m.movie_id = r.movie_id
  WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY r.movie_id, m.title
), k AS (
  SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM s
), scored AS (
  SELECT s.*, s.vote_count / (s.vote_count + k.m) * s.vote_average + k.m / (s.vote_count + k.m) * k.c AS score
  FROM s, k WHERE s.vote_count >= k.m
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, movie_id) AS rank FROM scored
)
SELECT rank, movie_id, title, vote_count, vote_average, score FROM ranked WHERE rank <= 10
