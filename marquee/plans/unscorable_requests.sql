WITH t AS (
  SELECT user_id, movie_id FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL SELECT user_id, movie_id FROM new_ratings WHERE rating IS NOT NULL
), tagged AS (
  SELECT q.request_id, q.user_id, q.movie_id,
         q.user_id IN (SELECT user_id FROM t) AS ku, q.movie_id IN (SELECT movie_id FROM t) AS km
  FROM score_requests q
)
SELECT request_id, user_id, movie_id,
       CASE WHEN NOT ku AND NOT km THEN 'unknown_both' WHEN NOT ku THEN 'unknown_user' ELSE 'unknown_movie' END AS reason
FROM tagged WHERE NOT ku OR NOT km
