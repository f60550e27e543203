WITH items AS (
  SELECT m.tmdb_id, m.title, m.keywords, m.genres, m.vote_count, m.vote_average, c."cast", c.crew
  FROM movie_metadata m JOIN movie_credits c ON c.tmdb_id = m.tmdb_id
), parsed AS (
  SELECT i.tmdb_id, i.title,
         CASE WHEN json_valid(CASE WHEN json_valid(i.keywords) THEN i.keywords
            ELSE regexp_replace(regexp_replace(i.keywords, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(i.keywords) LIKE '[%'
            AND json_type(CASE WHEN json_valid(i.keywords) THEN i.keywords
            ELSE regexp_replace(regexp_replace(i.keywords, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(i.keywords) THEN i.keywords
            ELSE regexp_replace(regexp_replace(i.keywords, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(i.keywords) THEN i.keywords
            ELSE regexp_replace(regexp_replace(i.keywords, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END AS kw,
         CASE WHEN json_valid(CASE WHEN json_valid(i."cast") THEN i."cast"
            ELSE regexp_replace(regexp_replace(i."cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(i."cast") LIKE '[%'
            AND json_type(CASE WHEN json_valid(i."cast") THEN i."cast"
            ELSE regexp_replace(regexp_replace(i."cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(i."cast") THEN i."cast"
            ELSE regexp_replace(regexp_replace(i."cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(i."cast") THEN i."cast"
            ELSE regexp_replace(regexp_replace(i."cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END AS ca,
         CASE WHEN json_valid(CASE WHEN json_valid(i.crew) THEN i.crew
            ELSE regexp_replace(regexp_replace(i.crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(i.crew) LIKE '[%'
            AND json_type(CASE WHEN json_valid(i.crew) THEN i.crew
            ELSE regexp_replace(regexp_replace(i.crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(i.crew) THEN i.crew
            ELSE regexp_replace(regexp_replace(i.crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(i.crew) THEN i.crew
            ELSE regexp_replace(regexp_replace(i.crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END AS cr,
         CASE WHEN json_valid(CASE WHEN json_valid(i.genres) THEN i.genres
            ELSE regexp_replace(regexp_replace(i.genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(i.genres) LIKE '[%'
            AND json_type(CASE WHEN json_valid(i.genres) THEN i.genres
            ELSE regexp_replace(regexp_replace(i.genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(i.genres) THEN i.genres
            ELSE regexp_replace(regexp_replace(i.genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(i.genres) THEN i.genres
            ELSE regexp_replace(regexp_replace(i.genres, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END AS ge
  FROM items i
), features AS (
  SELECT tmdb_id, title, coalesce(list_transform(list_slice(json_extract_string(kw, '$[*].name'), 1, 3), lambda x: lower(replace(x, ' ', ''))), []) AS keywords, coalesce(list_transform(list_slice(json_extract_string(ca, '$[*].name'), 1, 3), lambda x: lower(replace(x, ' ', ''))), []) AS "cast",
         coalesce(lower(replace(json_extract_string(list_filter(json_extract(cr, '$[*]'), lambda x: json_extract_string(x, '$.job') = 'Director')[1], '$.name'), ' ', '')), '') AS director, coalesce(list_transform(list_slice(json_extract_string(ge, '$[*].name'), 1, 3), lambda x: lower(replace(x, ' ', ''))), []) AS genres
  FROM parsed
), soup AS (
  SELECT *, concat_ws(' ', array_to_string(keywords, ' '), array_to_string("cast", ' '), director,
                      array_to_string(genres, ' ')) AS soup
  FROM features
), toks AS (
  SELECT tmdb_id, unnest(regexp_extract_all(lower(soup), '[\p{L}\p{N}_]{2,}')) AS term FROM soup
), tf AS (
  SELECT tmdb_id, term, count(*) AS tf FROM toks WHERE term NOT IN ({{STOP_WORDS}}) GROUP BY tmdb_id, term
), vec AS (
  SELECT tmdb_id, term, tf / sqrt(sum(tf * tf) OVER (PARTITION BY tmdb_id)) AS weight FROM tf
), v AS (
  SELECT *, 0 AS src FROM user_ratings UNION ALL SELECT *, 1 AS src FROM new_ratings
), current AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, src, rating)) AS rating FROM v
  WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) GROUP BY user_id, movie_id
), linked AS (
  SELECT movie_id, min(tmdb_id) AS tmdb_id FROM movie_links
  WHERE tmdb_id IN (SELECT tmdb_id FROM items) GROUP BY movie_id
), asked AS (
  SELECT request_id, user_id, r.movie_id, tmdb_id FROM score_requests r JOIN linked USING (movie_id)
), alike AS (
  SELECT a.request_id, a.user_id, a.movie_id, c.movie_id AS rated_id, c.rating,
         (SELECT sum(x.weight * y.weight) FROM vec x JOIN vec y USING (term)
          WHERE x.tmdb_id = a.tmdb_id AND y.tmdb_id = l.tmdb_id) AS similarity
  FROM asked a
  JOIN current c ON c.user_id = a.user_id AND c.movie_id <> a.movie_id
  JOIN linked l ON l.movie_id = c.movie_id
)
SELECT request_id, user_id, movie_id, sum(similarity * rating) / sum(similarity) AS prediction,
       count(*) AS n_used
FROM alike WHERE similarity > 0 GROUP BY request_id, user_id, movie_id
