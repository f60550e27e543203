SELECT title, count(*) AS n_items, list_sort(list(tmdb_id)) AS tmdb_ids
FROM movie_metadata GROUP BY title HAVING count(*) >= 2
