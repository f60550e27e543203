SELECT tmdb_id, 'metadata_only' AS side, title FROM movie_metadata
WHERE tmdb_id NOT IN (SELECT tmdb_id FROM movie_credits)
UNION ALL
SELECT tmdb_id, 'credits_only' AS side, title FROM movie_credits
WHERE tmdb_id NOT IN (SELECT tmdb_id FROM movie_metadata)
