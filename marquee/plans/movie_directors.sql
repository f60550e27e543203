WITH p AS (
  SELECT tmdb_id, CASE WHEN json_valid(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(crew) LIKE '[%'
            AND json_type(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END AS cr FROM movie_credits
)
SELECT tmdb_id, coalesce(json_extract_string(list_filter(json_extract(cr, '$[*]'), lambda x: json_extract_string(x, '$.job') = 'Director')[1], '$.name'), '') AS director
FROM p
