WITH items AS (
  SELECT m.tmdb_id, m.overview FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), toks AS (
  SELECT tmdb_id, unnest(regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM items
)
SELECT tmdb_id, term, count(*) AS tf FROM toks
WHERE term NOT IN ({{STOP_WORDS}}) GROUP BY tmdb_id, term
