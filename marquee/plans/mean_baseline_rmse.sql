WITH v AS (
  SELECT rating, ('0x' || substr(md5(concat_ws(':', 2, user_id, movie_id)), 1, 8))::BIGINT % 10 AS b FROM user_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), mu AS (SELECT avg(rating) AS mu FROM v WHERE b <= 5)
SELECT part, count(*) AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse
FROM (SELECT CASE WHEN b IN (6, 7) THEN 'validation' WHEN b >= 8 THEN 'test' END AS part, rating FROM v) x, mu
WHERE part IS NOT NULL GROUP BY part
