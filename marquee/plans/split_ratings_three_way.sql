SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', 2, user_id, movie_id)), 1, 8))::BIGINT % 10 <= 5 THEN 'train' WHEN ('0x' || substr(md5(concat_ws(':', 2, user_id, movie_id)), 1, 8))::BIGINT % 10 <= 7 THEN 'validation' ELSE 'test' END AS part
FROM user_ratings
