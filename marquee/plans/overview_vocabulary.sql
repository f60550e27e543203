WITH items AS (
  SELECT m.tmdb_id, m.overview FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), toks AS (
  SELECT tmdb_id, unnest(regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM items
), tf AS (
  SELECT DISTINCT tmdb_id, term FROM toks WHERE term NOT IN ({{STOP_WORDS}})
)
SELECT term, count(*) AS df,
       ln((1 + (SELECT count(*) FROM items)) / (1 + count(*))) + 1 AS idf
FROM tf GROUP BY term
