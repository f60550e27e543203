WITH p AS (
  SELECT tmdb_id, json_extract(CASE WHEN json_valid(CASE WHEN json_valid("cast") THEN "cast"
            ELSE regexp_replace(regexp_replace("cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim("cast") LIKE '[%'
            AND json_type(CASE WHEN json_valid("cast") THEN "cast"
            ELSE regexp_replace(regexp_replace("cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid("cast") THEN "cast"
            ELSE regexp_replace(regexp_replace("cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid("cast") THEN "cast"
            ELSE regexp_replace(regexp_replace("cast", '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END, '$[*]') AS ca, json_extract(CASE WHEN json_valid(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) AND ltrim(crew) LIKE '[%'
            AND json_type(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          THEN json(CASE WHEN json_valid(crew) THEN crew
            ELSE regexp_replace(regexp_replace(crew, '([\[{,:]\s*)''', '\1"', 'g'), '''(\s*[:,}\]])', '"\1', 'g') END) END, '$[*]') AS cr
  FROM movie_credits
), c AS (
  SELECT tmdb_id, 'cast' AS list, generate_subscripts(ca, 1) AS pos, unnest(ca) AS e FROM p
  UNION ALL
  SELECT tmdb_id, 'crew' AS list, generate_subscripts(cr, 1) AS pos, unnest(cr) AS e FROM p
)
SELECT tmdb_id, list, pos::BIGINT AS pos, json_extract_string(e, '$.id')::BIGINT AS person_id,
       json_extract_string(e, '$.name') AS name,
       CASE WHEN list = 'crew' THEN json_extract_string(e, '$.job') END AS job,
       CASE WHEN list = 'cast' THEN json_extract_string(e, '$.character') END AS "character"
FROM c
