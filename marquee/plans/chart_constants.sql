WITH items AS (
  SELECT m.* FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), k AS (
  SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m, count(*) AS n_items FROM items
)
SELECT c, m, n_items, (SELECT count(*) FROM items WHERE vote_count >= k.m) AS n_qualified FROM k
