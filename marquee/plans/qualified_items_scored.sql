WITH items AS (
  SELECT m.* FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), k AS (
  SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM items
), scored AS (
  SELECT i.tmdb_id, i.title, i.vote_count, i.vote_average,
         CASE WHEN i.vote_count + k.m = 0 THEN NULL
              ELSE i.vote_count / (i.vote_count + k.m) * i.vote_average
                   + k.m / (i.vote_count + k.m) * k.c END AS score
  FROM items i, k WHERE i.vote_count >= k.m
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, tmdb_id) AS rank,
       tmdb_id, title, vote_count, vote_average, score
FROM scored
