WITH items AS (
  SELECT m.tmdb_id, m.title, m.keywords, m.genres, m.vote_count, m.vote_average, c."cast", c.crew
  FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), g AS (
  SELECT tmdb_id, title, vote_count, vote_average,
         unnest(list_distinct(json_extract_string(CASE WHEN json_valid(CASE WHEN json_valid(genres) THEN genres
            ELSE regexp_replace(regexp_replace(genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(genres) LIKE '[%'
            AND json_type(CASE WHEN json_valid(genres) THEN genres
            ELSE regexp_replace(regexp_replace(genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(genres) THEN genres
            ELSE regexp_replace(regexp_replace(genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(genres) THEN genres
            ELSE regexp_replace(regexp_replace(genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END, '$[*].name'))) AS genre
  FROM items
), k AS (
  SELECT genre, avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM g
  WHERE genre IS NOT NULL GROUP BY genre
), scored AS (
  SELECT g.genre, g.tmdb_id, g.title,
         CASE WHEN g.vote_count + k.m = 0 THEN NULL
              ELSE g.vote_count / (g.vote_count + k.m) * g.vote_average + k.m / (g.vote_count + k.m) * k.c END AS score
  FROM g JOIN k ON k.genre = g.genre WHERE g.vote_count >= k.m
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC NULLS LAST, tmdb_id) AS rank FROM scored
)
SELECT genre, rank, tmdb_id, title, score FROM ranked WHERE rank <= 10
