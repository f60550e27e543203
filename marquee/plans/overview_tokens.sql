WITH items AS (
  SELECT m.tmdb_id, m.overview FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
)
SELECT tmdb_id,
       list_filter(regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}'),
                   lambda t: NOT list_contains([{{STOP_WORDS}}], t)) AS tokens
FROM items
