WITH items AS (
  SELECT m.tmdb_id, m.title, m.overview FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), toks AS (
  SELECT tmdb_id, unnest(regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM items
), tf AS (
  SELECT tmdb_id, term, count(*) AS tf FROM toks WHERE term NOT IN ({{STOP_WORDS}}) GROUP BY tmdb_id, term
), vocab AS (
  SELECT term, ln((1 + (SELECT count(*) FROM items)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term
), raw AS (
  SELECT tf.tmdb_id, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab ON vocab.term = tf.term
), vec AS (
  SELECT tmdb_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY tmdb_id)) AS weight FROM raw
), qi AS (
  SELECT tmdb_id AS query_tmdb_id FROM items
), dots AS (
  SELECT a.tmdb_id AS qid, b.tmdb_id AS iid, sum(a.weight * b.weight) AS score
  FROM vec a JOIN vec b ON a.term = b.term
  WHERE a.tmdb_id IN (SELECT query_tmdb_id FROM qi) GROUP BY a.tmdb_id, b.tmdb_id
), pairs AS (
  SELECT qi.query_tmdb_id AS qid, i.tmdb_id AS iid, coalesce(d.score, 0.0) AS score
  FROM qi JOIN items i ON i.tmdb_id <> qi.query_tmdb_id
  LEFT JOIN dots d ON d.qid = qi.query_tmdb_id AND d.iid = i.tmdb_id
), ranked AS (
  SELECT qid, iid, score,
         row_number() OVER (PARTITION BY qid ORDER BY round(score, 6) DESC, iid) AS rank
  FROM pairs
)
SELECT r.qid AS query_tmdb_id, r.rank, r.iid AS tmdb_id, i.title, r.score
FROM ranked r JOIN items i ON i.tmdb_id = r.iid
WHERE r.rank <= 10
