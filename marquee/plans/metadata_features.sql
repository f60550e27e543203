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
)
SELECT tmdb_id, keywords, "cast", director, genres, soup FROM soup
