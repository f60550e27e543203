WITH items AS (
  SELECT m.tmdb_id, m.overview FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), toks AS (
  SELECT tmdb_id, unnest(regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM items
), tf AS (
  SELECT tmdb_id, term, count(*) AS tf FROM toks WHERE term NOT IN ({{STOP_WORDS}}) GROUP BY tmdb_id, term
), vocab AS (
  SELECT term, ln((1 + (SELECT count(*) FROM items)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term
), raw AS (
  SELECT tf.tmdb_id, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab ON vocab.term = tf.term
)
SELECT tmdb_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY tmdb_id)) AS weight FROM raw
