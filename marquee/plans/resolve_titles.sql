SELECT q.query_id, q.title, m.tmdb_id
FROM title_queries q
JOIN movie_metadata m ON m.title = q.title
JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
