WITH p AS (
  SELECT user_id, age FROM user_profiles
  WHERE gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56) AND occupation BETWEEN 0 AND 20
), s AS (
  SELECT p.age, r.movie_id, m.title, count(*) AS vote_count, avg(r.rating) AS vote_average
  FROM user_ratings r JOIN p ON p.user_id = r.user_id JOIN movies m ON m.movie_id = r.movie_id
  WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY p.age, r.movie_id, m.title
), k AS (
  SELECT age, avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM s GROUP BY age
), scored AS (
  SELECT s.*, s.vote_count / (s.vote_count + k.m) * s.vote_average + k.m / (s.vote_count + k.m) * k.c AS score
  FROM s JOIN k ON k.age = s.age WHERE s.vote_count >= k.m
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY age ORDER BY round(score, 6) DESC NULLS LAST, movie_id) AS rank
  FROM scored
)
SELECT age, rank, movie_id, title, vote_count, vote_average, score FROM ranked WHERE rank <= 10
