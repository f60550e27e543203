SELECT m.tmdb_id, m.title, m.overview, m.vote_average, m.vote_count, m.popularity,
       m.keywords, m.genres, c.title AS credits_title, c."cast", c.crew
FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
