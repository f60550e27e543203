WITH items AS (
  SELECT m.* FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), ranked AS (
  SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, tmdb_id) AS rank,
         tmdb_id, title, popularity FROM items
)
SELECT * FROM ranked WHERE rank <= 6
